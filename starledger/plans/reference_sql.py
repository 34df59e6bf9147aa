"""Reference SQL for the batch reports, used to test the Spark plans.

Each constant states what one job returns as plain SQL over the stored tables
(``transaction_facts``, ``product_catalog``, ``customer_profiles``)
registered as views under those names.  The statements are written for DuckDB
and are run by the test suite next to the Spark jobs; Spark never executes
them.  Ratios use the same operation order as the Spark measures
(100 * profit / gross as doubles) so that both sides round alike.
"""

from __future__ import annotations

# Each fact row joined to the product catalog, left outer on the exact id.
_FACT_PRODUCT = """
fp AS (
  SELECT f.*, p.product_name, p.product_category, p.product_subcategory, p.cost_price
  FROM transaction_facts f LEFT JOIN product_catalog p ON f.product_id = p.product_id
)"""

# The 25-column wide sales table.
_WIDE = """
wide AS (
  SELECT f.transaction_id AS TransactionID, f.sale_date AS SaleDate,
         CAST(year(f.sale_date) AS INTEGER) AS SaleYear,
         CAST(quarter(f.sale_date) AS INTEGER) AS SaleQuarter,
         'Q' || CAST(quarter(f.sale_date) AS VARCHAR) || ' ' || CAST(year(f.sale_date) AS VARCHAR) AS QuarterLabel,
         monthname(f.sale_date) AS MonthName, CAST(month(f.sale_date) AS INTEGER) AS MonthNum,
         dayname(f.sale_date) AS DayOfWeek,
         f.region AS Region, f.sales_channel AS SalesChannel, f.quantity AS Quantity, f.unit_price AS UnitPrice,
         p.product_id AS ProductID, p.product_name AS ProductName, p.product_category AS ProductCategory,
         p.product_subcategory AS ProductSubcategory, p.cost_price AS CostPrice,
         c.customer_id AS CustomerID, c.customer_name AS CustomerName, c.customer_segment AS CustomerSegment,
         c.city AS City, c.country AS Country,
         CAST(f.quantity * f.unit_price AS DECIMAL(38,2)) AS GrossSales,
         CAST((f.unit_price - coalesce(p.cost_price, 0)) * f.quantity AS DECIMAL(38,2)) AS Profit,
         CAST(coalesce(p.cost_price, 0) * f.quantity AS DECIMAL(38,2)) AS TotalCost
  FROM transaction_facts f
  LEFT JOIN product_catalog p ON f.product_id = p.product_id
  LEFT JOIN customer_profiles c ON f.customer_id = c.customer_id
)"""


def _margin(p: str = "Profit", g: str = "GrossSales") -> str:
    return f"100 * CAST({p} AS DOUBLE) / NULLIF(CAST({g} AS DOUBLE), 0)"


def _aov(g: str = "GrossSales", n: str = "orders") -> str:
    return f"CAST({g} AS DOUBLE) / NULLIF(CAST({n} AS DOUBLE), 0)"


def _growth(g: str = "GrossSales", p: str = "PrevGrossSales") -> str:
    return f"CAST({g} - {p} AS DOUBLE) / NULLIF(abs(CAST({p} AS DOUBLE)), 0) * 100"


_SUMS = "CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales, CAST(sum(Profit) AS DECIMAL(38,2)) AS Profit"

SALES_ENRICHED_SQL = f"WITH {_WIDE} SELECT * FROM wide"

RESTRICTED_SALES_VIEW_SQL = f"WITH {_WIDE} SELECT * EXCLUDE (CostPrice, Profit, TotalCost) FROM wide"

JOIN_PRODUCTS_SQL = f"WITH {_FACT_PRODUCT} SELECT * FROM fp"

LINE_METRICS_SQL = f"""WITH {_FACT_PRODUCT}
SELECT transaction_id, product_id, quantity, unit_price, cost_price,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS GrossSales,
       CAST(coalesce(cost_price, 0) * quantity AS DECIMAL(38,2)) AS TotalCost,
       CAST((unit_price - coalesce(cost_price, 0)) * quantity AS DECIMAL(38,2)) AS Profit
FROM fp"""

DATE_DIMENSIONS_SQL = """
SELECT transaction_id, sale_date, CAST(year(sale_date) AS INTEGER) AS SaleYear,
       CAST(quarter(sale_date) AS INTEGER) AS SaleQuarter,
       'Q' || CAST(quarter(sale_date) AS VARCHAR) || ' ' || CAST(year(sale_date) AS VARCHAR) AS QuarterLabel,
       monthname(sale_date) AS MonthName, CAST(month(sale_date) AS INTEGER) AS MonthNum,
       dayname(sale_date) AS DayOfWeek
FROM transaction_facts"""

DYNAMIC_DATE_QUARTER_SQL = """
SELECT transaction_id, sale_date, CAST(date_trunc('quarter', sale_date) AS DATE) AS Period FROM transaction_facts"""

ORPHAN_PRODUCTS_SQL = """
SELECT f.* FROM transaction_facts f
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = f.product_id)"""

ORPHAN_CUSTOMERS_SQL = """
SELECT f.* FROM transaction_facts f
WHERE NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = f.customer_id)"""

GROSS_SALES_BY_REGION_CHANNEL_SQL = f"""WITH {_WIDE}
SELECT Region, SalesChannel, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL"""

PROFIT_BY_YEAR_CATEGORY_SQL = f"""WITH {_WIDE}
SELECT SaleYear, ProductCategory, CAST(sum(Profit) AS DECIMAL(38,2)) AS Profit FROM wide GROUP BY ALL"""

MARGIN_BY_SEGMENT_SQL = f"""WITH {_WIDE}, g AS (SELECT CustomerSegment, {_SUMS} FROM wide GROUP BY ALL)
SELECT CustomerSegment, {_margin()} AS MarginPct FROM g"""

AVG_ORDER_VALUE_BY_CHANNEL_SQL = f"""WITH {_WIDE}, g AS (
  SELECT SalesChannel, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales,
         count(DISTINCT TransactionID) AS orders FROM wide GROUP BY ALL)
SELECT SalesChannel, {_aov()} AS AvgOrderValue FROM g"""

DASHBOARD_FILTERS_EXAMPLE_SQL = f"""WITH {_WIDE}
SELECT * FROM wide
WHERE SaleYear IN (2023, 2024) AND Region IN ('Europe', 'Asia')
  AND CustomerSegment IN ('High-Value', 'Regular') AND ProductCategory IN ('Electronics')"""

KPI_SUMMARY_SQL = f"""WITH {_WIDE}, g AS (
  SELECT {_SUMS}, count(DISTINCT TransactionID) AS orders FROM wide)
SELECT GrossSales, Profit, {_margin()} AS MarginPct, {_aov()} AS AvgOrderValue FROM g"""

KPI_SPARKLINES_SQL = f"""WITH {_WIDE}, g AS (
  SELECT CAST(date_trunc('month', SaleDate) AS DATE) AS Period, {_SUMS},
         count(DISTINCT TransactionID) AS orders FROM wide GROUP BY ALL)
SELECT Period, GrossSales, Profit, {_margin()} AS MarginPct, {_aov()} AS AvgOrderValue FROM g"""

SALES_TREND_QUARTER_SQL = f"""WITH {_WIDE}, g AS (
  SELECT CAST(date_trunc('quarter', SaleDate) AS DATE) AS Period, {_SUMS} FROM wide GROUP BY ALL)
SELECT Period, GrossSales, Profit, {_margin()} AS MarginPct FROM g"""

SALES_BY_REGION_SQL = f"""WITH {_WIDE}
SELECT Region, SalesChannel, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL"""

SALES_BY_CHANNEL_SQL = f"""WITH {_WIDE}, g AS (SELECT SalesChannel, {_SUMS} FROM wide GROUP BY ALL)
SELECT SalesChannel, GrossSales, {_margin()} AS MarginPct FROM g"""

CATEGORY_TREEMAP_SQL = f"""WITH {_WIDE}, g AS (SELECT ProductCategory, {_SUMS} FROM wide GROUP BY ALL)
SELECT ProductCategory, GrossSales, {_margin()} AS MarginPct FROM g"""

SEGMENT_SHARE_SQL = f"""WITH {_WIDE}, g AS (SELECT CustomerSegment, {_SUMS} FROM wide GROUP BY ALL)
SELECT CustomerSegment, GrossSales,
       100 * CAST(GrossSales AS DOUBLE) / NULLIF(CAST(sum(GrossSales) OVER () AS DOUBLE), 0) AS SharePct,
       {_margin()} AS MarginPct FROM g"""

YOY_GROWTH_YEAR_SQL = f"""WITH {_WIDE}, g AS (
  SELECT CAST(date_trunc('year', SaleDate) AS DATE) AS Period,
         CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL),
l AS (SELECT Period, GrossSales, lag(GrossSales) OVER (ORDER BY Period) AS PrevGrossSales FROM g)
SELECT Period, GrossSales, PrevGrossSales, {_growth()} AS GrowthPct FROM l"""

KPI_DELTA_SQL = f"""WITH {_WIDE}, g AS (
  SELECT CAST(date_trunc('year', SaleDate) AS DATE) AS Period,
         CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL),
l AS (SELECT Period, GrossSales, lag(GrossSales) OVER (ORDER BY Period) AS PrevGrossSales FROM g),
r AS (SELECT Period, GrossSales, {_growth()} AS GrowthPct FROM l)
SELECT Period, GrossSales, GrowthPct,
       CASE WHEN GrowthPct > 0 THEN 'up' WHEN GrowthPct < 0 THEN 'down' WHEN GrowthPct = 0 THEN 'flat' END AS Direction
FROM r"""

IN_TOP_10_SQL = f"""WITH {_WIDE}, g AS (
  SELECT ProductID, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL),
r AS (SELECT ProductID, GrossSales, CAST(rank() OVER (ORDER BY GrossSales DESC NULLS LAST) AS INTEGER) AS Rank FROM g)
SELECT ProductID, GrossSales, Rank, true AS InTopN FROM r WHERE Rank <= 10"""

COUNTRY_MARGIN_SQL = f"""WITH {_WIDE}, g AS (
  SELECT Country, {_SUMS}, count(DISTINCT CustomerID) AS Customers FROM wide GROUP BY ALL)
SELECT Country, GrossSales, Profit, {_margin()} AS MarginPct, Customers FROM g"""

WEEKDAY_SALES_SQL = f"""WITH {_WIDE}, g AS (
  SELECT DayOfWeek, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales, count(*) AS Lines,
         count(DISTINCT TransactionID) AS orders FROM wide GROUP BY ALL)
SELECT DayOfWeek, GrossSales, Lines, {_aov()} AS AvgOrderValue FROM g"""

SEGMENT_QUARTER_TREND_SQL = f"""WITH {_WIDE}, g AS (
  SELECT CustomerSegment, SaleYear, SaleQuarter, {_SUMS} FROM wide GROUP BY ALL)
SELECT CustomerSegment, SaleYear, SaleQuarter, GrossSales, {_margin()} AS MarginPct FROM g"""

CHANNEL_REGION_GROWTH_SQL = f"""WITH {_WIDE}, g AS (
  SELECT Region, SalesChannel, SaleYear, CAST(sum(GrossSales) AS DECIMAL(38,2)) AS GrossSales FROM wide GROUP BY ALL),
l AS (SELECT *, lag(GrossSales) OVER (PARTITION BY Region, SalesChannel ORDER BY SaleYear) AS PrevGrossSales FROM g)
SELECT Region, SalesChannel, SaleYear, GrossSales, PrevGrossSales, {_growth()} AS GrowthPct FROM l"""

SUBCATEGORY_DRILLDOWN_SQL = f"""WITH {_WIDE}, g AS (
  SELECT ProductCategory, ProductSubcategory, {_SUMS}, count(DISTINCT ProductID) AS Products FROM wide GROUP BY ALL)
SELECT ProductCategory, ProductSubcategory, GrossSales, {_margin()} AS MarginPct, Products FROM g"""

TRANSACTION_PROFILE_SQL = """
SELECT count(*) AS TotalRows, min(sale_date) AS EarliestDate, max(sale_date) AS LatestDate,
       count(DISTINCT region) AS Regions, count(DISTINCT sales_channel) AS Channels,
       count(DISTINCT product_id) AS Products, count(DISTINCT customer_id) AS Customers
FROM transaction_facts"""

PRODUCT_PROFILE_SQL = """
SELECT count(*) AS TotalProducts, count(DISTINCT product_category) AS Categories,
       count(DISTINCT product_subcategory) AS Subcategories, min(cost_price) AS MinCost, max(cost_price) AS MaxCost
FROM product_catalog"""

CATEGORY_COSTS_SQL = """
SELECT product_category AS ProductCategory, count(*) AS Products, min(cost_price) AS MinCost, max(cost_price) AS MaxCost
FROM product_catalog GROUP BY ALL ORDER BY ProductCategory NULLS FIRST"""

CUSTOMER_PROFILE_SQL = """
SELECT count(*) AS TotalCustomers, count(DISTINCT customer_segment) AS Segments, count(DISTINCT country) AS Countries
FROM customer_profiles"""

SEGMENT_COUNTRIES_SQL = """
SELECT customer_segment AS CustomerSegment, count(*) AS Customers,
       string_agg(DISTINCT country, ', ' ORDER BY country) AS Countries
FROM customer_profiles GROUP BY ALL ORDER BY CustomerSegment NULLS FIRST"""

REGION_PROFIT_REPORT_SQL = f"""WITH {_FACT_PRODUCT},
g AS (
  SELECT region AS Region,
         CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)) AS Profit,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales, count(*) AS Transactions, 0 AS t
  FROM fp GROUP BY region
  UNION ALL
  SELECT 'GRAND TOTAL',
         CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)),
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)), count(*), 1
  FROM fp)
SELECT Region, round(Profit, 2) AS Profit, round(GrossSales, 2) AS GrossSales,
       round({_margin()}, 1) AS MarginPct, Transactions
FROM g ORDER BY t, Profit DESC"""

REGION_PROFIT_ROLLUP_SQL = f"""WITH {_FACT_PRODUCT}
SELECT region AS Region, grouping(region) = 1 AS IsTotal,
       round(CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)), 2) AS Profit
FROM fp GROUP BY ROLLUP (region)"""

TOP_PRODUCTS_SQL = f"""WITH {_FACT_PRODUCT}, g AS (
  SELECT product_id AS ProductID, product_name AS ProductName, product_category AS ProductCategory,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales,
         CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)) AS Profit
  FROM fp GROUP BY ALL)
SELECT ProductID, ProductName, ProductCategory, round(GrossSales, 2) AS GrossSales, round(Profit, 2) AS Profit,
       round({_margin()}, 1) AS MarginPct
FROM g ORDER BY GrossSales DESC, ProductID NULLS FIRST, ProductName NULLS FIRST, ProductCategory NULLS FIRST
LIMIT 10"""

TOP_PRODUCTS_BY_REGION_SQL = """WITH g AS (
  SELECT region AS Region, product_id AS ProductID,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales
  FROM transaction_facts GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Region ORDER BY GrossSales DESC, ProductID) AS INTEGER)
      AS RankInRegion FROM g)
SELECT Region, RankInRegion, ProductID, GrossSales FROM r WHERE RankInRegion <= 5"""

CUSTOMER_SALES_RANKING_SQL = f"""WITH {_FACT_PRODUCT}, g AS (
  SELECT customer_id AS CustomerID, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales,
         CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)) AS Profit,
         count(DISTINCT transaction_id) AS Transactions
  FROM fp GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY GrossSales DESC, CustomerID) AS INTEGER) AS Rank FROM g)
SELECT Rank, CustomerID, GrossSales, Profit, {_margin()} AS MarginPct, Transactions FROM r WHERE Rank <= 100"""

COLLATED_REGION_SALES_SQL = """
SELECT min(region) AS Region, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales,
       count(*) AS Transactions
FROM transaction_facts
GROUP BY rtrim(lower(strip_accents(region)), ' ')"""

LATE_ARRIVAL_PROFILE_SQL = """WITH d AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS Period,
         CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INTEGER) AS delay
  FROM transaction_facts)
SELECT Period, count(*) AS Rows, count(*) FILTER (WHERE delay > 7) AS LateRows,
       max(delay) AS MaxDelayDays,
       CAST(count(*) FILTER (WHERE delay > 7) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS LateShare
FROM d GROUP BY Period"""

ROW_COUNTS_SQL = """
SELECT 'transaction_facts' AS TableName, count(*) AS RowCount, 'Expected: 5000' AS Expected FROM transaction_facts
UNION ALL SELECT 'product_catalog', count(*), 'Expected: 20' FROM product_catalog
UNION ALL SELECT 'customer_profiles', count(*), 'Expected: 120' FROM customer_profiles"""

DATE_RANGE_CHECK_SQL = """
SELECT min(sale_date) AS EarliestDate, max(sale_date) AS LatestDate,
       CAST(max(sale_date) - min(sale_date) AS INTEGER) AS SpanDays,
       count(DISTINCT year(sale_date)) AS YearsCovered,
       'Expected: 2020-01-01 to 2025-12-31' AS Expected
FROM transaction_facts"""

QUARTER_DISTRIBUTION_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS SaleYear, CAST(quarter(sale_date) AS INTEGER) AS SaleQuarter,
       count(*) AS "Rows",
       CASE WHEN count(*) BETWEEN 190 AND 230 THEN 'OK' ELSE 'CHECK - outside expected range' END AS Status
FROM transaction_facts GROUP BY ALL ORDER BY 1, 2"""

DIMENSION_VALUES_SQL = """
SELECT 'Regions' AS Dimension, string_agg(DISTINCT region, ' | ' ORDER BY region) AS "Values" FROM transaction_facts
UNION ALL SELECT 'Channels', string_agg(DISTINCT sales_channel, ' | ' ORDER BY sales_channel) FROM transaction_facts
UNION ALL SELECT 'Segments', string_agg(DISTINCT customer_segment, ' | ' ORDER BY customer_segment) FROM customer_profiles
UNION ALL SELECT 'Categories', string_agg(DISTINCT product_category, ' | ' ORDER BY product_category) FROM product_catalog"""

JOIN_INTEGRITY_SQL = """WITH c AS (
  SELECT 'Transactions with no matching Product' AS Check_Name,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = f.product_id)) AS Count,
         'ProductID' AS k
  FROM transaction_facts f
  UNION ALL
  SELECT 'Transactions with no matching Customer',
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = f.customer_id)),
         'CustomerID'
  FROM transaction_facts f)
SELECT Check_Name, Count, CASE WHEN Count = 0 THEN 'PASS' ELSE 'FAIL - check ' || k || ' values' END AS Result FROM c"""

GRAND_TOTAL_PROOF_SQL = f"""WITH {_FACT_PRODUCT}, s AS (
  SELECT CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)) AS correct,
         CAST((sum(unit_price) - sum(coalesce(cost_price, 0))) * sum(quantity) AS DECIMAL(38,2)) AS wrong
  FROM fp)
SELECT round(correct, 2) AS CorrectProfit, round(wrong, 2) AS WrongFormula_DoNotUse,
       round(CAST(abs(wrong - correct) AS DOUBLE) / NULLIF(CAST(correct AS DOUBLE), 0) * 100, 1) AS ErrorPct
FROM s"""

RECONCILE_TOTALS_BY_REGION_SQL = f"""WITH {_FACT_PRODUCT},
g AS (SELECT region, sum((unit_price - coalesce(cost_price, 0)) * quantity) AS p FROM fp GROUP BY region),
s AS (SELECT CAST((SELECT sum(p) FROM g) AS DECIMAL(38,2)) AS SumOfGroups,
             CAST((SELECT sum((unit_price - coalesce(cost_price, 0)) * quantity) FROM fp) AS DECIMAL(38,2)) AS GrandTotal)
SELECT SumOfGroups, GrandTotal, CAST(SumOfGroups - GrandTotal AS DECIMAL(38,2)) AS Difference,
       CASE WHEN SumOfGroups - GrandTotal = 0 THEN 'PASS' ELSE 'FAIL' END AS Result FROM s"""

DUPLICATE_KEYS_SQL = """
SELECT 'transaction_facts' AS TableName, CAST(transaction_id AS VARCHAR) AS KeyValue, count(*) AS "Rows"
FROM transaction_facts GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'product_catalog', product_id, count(*) FROM product_catalog GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customer_profiles', customer_id, count(*) FROM customer_profiles GROUP BY 2 HAVING count(*) > 1"""

DIMENSION_VIOLATIONS_SQL = """
WITH p AS (SELECT * FROM product_catalog), c AS (SELECT * FROM customer_profiles)
SELECT 'product_catalog' AS TableName, product_id AS KeyValue, 'product_id' AS ColumnName,
       CAST(length(product_id) AS INTEGER) AS Length FROM p WHERE product_id IS NULL OR length(product_id) > 10
UNION ALL SELECT 'product_catalog', product_id, 'product_name', length(product_name) FROM p WHERE length(product_name) > 100
UNION ALL SELECT 'product_catalog', product_id, 'product_category', length(product_category) FROM p
  WHERE length(product_category) > 50
UNION ALL SELECT 'product_catalog', product_id, 'product_subcategory', length(product_subcategory) FROM p
  WHERE length(product_subcategory) > 50
UNION ALL SELECT 'customer_profiles', customer_id, 'customer_id', length(customer_id) FROM c
  WHERE customer_id IS NULL OR length(customer_id) > 10
UNION ALL SELECT 'customer_profiles', customer_id, 'customer_name', length(customer_name) FROM c
  WHERE length(customer_name) > 100
UNION ALL SELECT 'customer_profiles', customer_id, 'customer_segment', length(customer_segment) FROM c
  WHERE length(customer_segment) > 50
UNION ALL SELECT 'customer_profiles', customer_id, 'city', length(city) FROM c WHERE length(city) > 100
UNION ALL SELECT 'customer_profiles', customer_id, 'country', length(country) FROM c WHERE length(country) > 100"""

CURRENT_TRANSACTIONS_SQL = """
SELECT * FROM transaction_facts
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1"""


FACT_TABLE_SQL = "SELECT * FROM transaction_facts"

FACTS_WITH_SALE_YEAR_SQL = "SELECT *, CAST(year(sale_date) AS INTEGER) AS sale_year FROM transaction_facts"

JSON_FILE_PREVIEW_SQL = """
SELECT file_name, CAST(strlen(body) AS BIGINT) AS json_file_size, substring(body, 1, 80) AS preview
FROM customer_json_files"""

DAILY_SALES_SQL = f"""WITH {_FACT_PRODUCT}
SELECT sale_date, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales,
       CAST(sum((unit_price - coalesce(cost_price, 0)) * quantity) AS DECIMAL(38,2)) AS Profit,
       count(*) AS Lines
FROM fp GROUP BY sale_date"""

REGION_CHANNEL_TOTALS_SQL = """
SELECT region AS Region, sales_channel AS SalesChannel,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales, count(*) AS Lines
FROM transaction_facts GROUP BY ALL"""

LOAD_DAY_INTEGRITY_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS LoadDate, count(*) AS Lines,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL))
         AS OrphanProducts,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL))
         AS OrphanCustomers
FROM transaction_facts GROUP BY 1"""

SALES_RESTATEMENT_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month, quantity * unit_price AS amount FROM transaction_facts),
months AS (SELECT DISTINCT month AS closing FROM f),
current_rows AS (
  SELECT * FROM f QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY loaded_at DESC, sale_date DESC, amount DESC) = 1),
known_rows AS (
  SELECT * FROM months, f WHERE loaded_at < closing + INTERVAL 1 MONTH + INTERVAL 7 DAY
  QUALIFY row_number() OVER (
    PARTITION BY closing, transaction_id ORDER BY loaded_at DESC, sale_date DESC, amount DESC) = 1),
reported AS (SELECT month, sum(amount) AS s FROM known_rows WHERE month = closing GROUP BY 1),
current_sales AS (SELECT month, sum(amount) AS s FROM current_rows GROUP BY 1)
SELECT coalesce(r.month, c.month) AS Period,
       CAST(coalesce(r.s, 0) AS DECIMAL(38,2)) AS ReportedSales,
       CAST(coalesce(c.s, 0) AS DECIMAL(38,2)) AS CurrentSales,
       CAST(coalesce(c.s, 0) - coalesce(r.s, 0) AS DECIMAL(38,2)) AS Change
FROM reported r FULL JOIN current_sales c ON r.month = c.month"""

CUSTOMER_RETENTION_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter FROM transaction_facts),
c AS (SELECT customer_id, min(quarter) AS cohort FROM f GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT c.cohort AS CohortQuarter,
       CAST(datediff('quarter', c.cohort, f.quarter) AS INTEGER) AS QuartersSince,
       any_value(sizes.n) AS CohortCustomers,
       count(DISTINCT f.customer_id) AS ActiveCustomers,
       100.0 * CAST(count(DISTINCT f.customer_id) AS DOUBLE) / CAST(any_value(sizes.n) AS DOUBLE) AS RetentionPct,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS GrossSales
FROM f JOIN c ON f.customer_id = c.customer_id JOIN sizes ON sizes.cohort = c.cohort
GROUP BY 1, 2"""

# A label without white space and hyphens in lower case, looked up among the declared ones.
_LABEL_KEY = r"lower(regexp_replace({0}, '[\s\x{{A0}}-]', '', 'g'))"
STANDARD_LABELS_SQL = f"""
SELECT transaction_id, product_id, customer_id, sale_date, quantity, unit_price,
       CASE {_LABEL_KEY.format('region')} WHEN 'northamerica' THEN 'North America' WHEN 'europe' THEN 'Europe'
         WHEN 'asia' THEN 'Asia' ELSE region END AS region,
       CASE {_LABEL_KEY.format('sales_channel')} WHEN 'online' THEN 'Online' WHEN 'retailstore' THEN 'Retail Store'
         WHEN 'partner' THEN 'Partner' ELSE sales_channel END AS sales_channel,
       source_file, loaded_at
FROM transaction_facts"""

# The range from 2023-11-15 to 2024-02-12, and the 90 days before it.
DATE_RANGE_KPIS_SQL = f"""WITH {_WIDE},
spans(Span, FromDate, ToDate) AS (VALUES
  ('current', DATE '2023-11-15', DATE '2024-02-12'), ('previous', DATE '2023-08-17', DATE '2023-11-14')),
g AS (SELECT Span, {_SUMS}, count(DISTINCT TransactionID) AS orders
      FROM spans JOIN wide ON SaleDate BETWEEN FromDate AND ToDate GROUP BY 1)
SELECT s.Span, FromDate, ToDate, GrossSales, Profit, {_margin()} AS MarginPct, {_aov()} AS AvgOrderValue
FROM spans s LEFT JOIN g ON s.Span = g.Span"""

LOAD_CHECKS_SQL = f"""
WITH integrity AS ({JOIN_INTEGRITY_SQL}), repeated AS ({DUPLICATE_KEYS_SQL}),
quarters AS (SELECT count(*) AS n FROM transaction_facts GROUP BY year(sale_date), quarter(sale_date)),
checks(CheckName, Expected, Actual) AS (
  SELECT 'transactions', '5000', CAST(count(*) AS VARCHAR) FROM transaction_facts
  UNION ALL SELECT 'products', '20', CAST(count(*) AS VARCHAR) FROM product_catalog
  UNION ALL SELECT 'customers', '120', CAST(count(*) AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'earliest_date', '2020-01-01', CAST(min(sale_date) AS VARCHAR) FROM transaction_facts
  UNION ALL SELECT 'latest_date', '2025-12-31', CAST(max(sale_date) AS VARCHAR) FROM transaction_facts
  UNION ALL SELECT 'quarters_in_band', '24', CAST(count(*) AS VARCHAR) FROM quarters WHERE n BETWEEN 190 AND 230
  UNION ALL SELECT 'regions', '3', CAST(count(DISTINCT region) AS VARCHAR) FROM transaction_facts
  UNION ALL SELECT 'channels', '3', CAST(count(DISTINCT sales_channel) AS VARCHAR) FROM transaction_facts
  UNION ALL SELECT 'segments', '3', CAST(count(DISTINCT customer_segment) AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'countries', '6', CAST(count(DISTINCT country) AS VARCHAR) FROM customer_profiles
  UNION ALL SELECT 'unmatched_products', '0', CAST("Count" AS VARCHAR) FROM integrity WHERE Check_Name LIKE '%Product'
  UNION ALL SELECT 'unmatched_customers', '0', CAST("Count" AS VARCHAR) FROM integrity WHERE Check_Name LIKE '%Customer'
  UNION ALL SELECT 'repeated_keys', '0', CAST(count(*) AS VARCHAR) FROM repeated)
SELECT *, CASE WHEN Expected IS NOT DISTINCT FROM Actual THEN 'PASS' ELSE 'FAIL' END AS Result FROM checks"""

# Every combination of the five filters, each set or open.
SALES_CUBE_SQL = f"""WITH {_WIDE}, g AS (
  SELECT concat_ws(',', CASE WHEN GROUPING(SaleYear) = 0 THEN 'SaleYear' END, CASE WHEN GROUPING(Region) = 0 THEN 'Region' END,
           CASE WHEN GROUPING(SalesChannel) = 0 THEN 'SalesChannel' END,
           CASE WHEN GROUPING(CustomerSegment) = 0 THEN 'CustomerSegment' END,
           CASE WHEN GROUPING(ProductCategory) = 0 THEN 'ProductCategory' END) AS FiltersSet,
         SaleYear, Region, SalesChannel, CustomerSegment, ProductCategory,
         {_SUMS}, count(DISTINCT TransactionID) AS orders
  FROM wide GROUP BY CUBE (SaleYear, Region, SalesChannel, CustomerSegment, ProductCategory))
SELECT FiltersSet, SaleYear, Region, SalesChannel, CustomerSegment, ProductCategory, GrossSales, Profit,
       {_margin()} AS MarginPct, {_aov()} AS AvgOrderValue FROM g"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, sale_date, product_id FROM transaction_facts WHERE quantity > 0),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM b)),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a AS ProductA, p.b AS ProductB, p.n AS Baskets, sa.n AS BasketsA, sb.n AS BasketsB,
       CAST(p.n AS DOUBLE) * (SELECT n FROM n) / (CAST(sa.n AS DOUBLE) * sb.n) AS Lift
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b"""

SALES_GROWTH_DRIVERS_SQL = """
WITH s AS (SELECT CAST(year(sale_date) AS INTEGER) AS y, product_id, sum(quantity) AS q, sum(quantity * unit_price) AS s
           FROM transaction_facts GROUP BY 1, 2),
years AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM (SELECT DISTINCT y FROM s)),
ids AS (SELECT DISTINCT years.y, before, product_id FROM years JOIN s ON s.y IN (years.y, before) WHERE before IS NOT NULL),
p AS (SELECT i.y, i.before, coalesce(a.q, 0) AS q0, coalesce(b.q, 0) AS q1, coalesce(a.s, 0) AS s0, coalesce(b.s, 0) AS s1
      FROM ids i LEFT JOIN s a ON a.y = i.before AND a.product_id = i.product_id
      LEFT JOIN s b ON b.y = i.y AND b.product_id = i.product_id)
SELECT y AS SaleYear, before AS PrevYear,
       round(coalesce(sum((q1 - q0) * CAST(s0 AS DOUBLE) / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS VolumeEffect,
       round(coalesce(sum((CAST(s1 AS DOUBLE) / q1 - CAST(s0 AS DOUBLE) / q0) * q1) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS PriceEffect,
       CAST(coalesce(sum(s1 - s0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS DECIMAL(38,2)) AS RangeEffect,
       CAST(sum(s1 - s0) AS DECIMAL(38,2)) AS Change
FROM p GROUP BY 1, 2"""
