-- INFO - Batches
SELECT DISTINCT loadidentifier FROM IDENTIFIER(:table) WHERE loadidentifier IS NOT NULL;

-- ISSUE - No Revision
SELECT * FROM IDENTIFIER(:table) WHERE revision IS NULL;

-- INFO - Repeated Rows
SELECT *, count(*) AS copies FROM IDENTIFIER(:table) GROUP BY ALL HAVING copies > 1;
