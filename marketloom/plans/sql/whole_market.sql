-- All companies as one market.
SELECT *, 1 AS market FROM companies
