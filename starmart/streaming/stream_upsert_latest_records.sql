-- The keyed table ends equal to the batch merge of amendments.
SELECT * FROM merge_arrival_amendments
