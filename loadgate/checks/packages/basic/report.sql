/* A first look at any staging table of revisions. */

-- INFO - Total Rows
SELECT count(*) AS cnt FROM IDENTIFIER(:table);

-- ISSUE - No Revision
SELECT * FROM IDENTIFIER(:table) WHERE revision IS NULL;

-- ISSUE - Long Id
SELECT * FROM IDENTIFIER(:table) WHERE length(tc_id) > 30;
