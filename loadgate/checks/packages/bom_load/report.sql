/* A first look at staged bills of materials. */

-- INFO - Lines
SELECT count(*) AS cnt FROM IDENTIFIER(:table);

-- INFO - Parents
SELECT DISTINCT parent_tc_id FROM IDENTIFIER(:table) WHERE parent_tc_id IS NOT NULL;

-- ISSUE - No Quantity
SELECT * FROM IDENTIFIER(:table) WHERE quantity IS NULL;

-- ISSUE - Own Child
SELECT * FROM IDENTIFIER(:table) WHERE parent_tc_id = child_tc_id;
