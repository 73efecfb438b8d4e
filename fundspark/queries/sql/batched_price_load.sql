WITH offers AS MATERIALIZED (
    SELECT e.row_id, s.nav_date, $strip(e.isin) AS fund,
           (row_number() OVER (ORDER BY e.row_id, s.nav_date) - 1) // 10000 + 1 AS batch_no,
           length(fund) >= 8 AND fund IN (SELECT isin FROM funds) AND s.nav >= 0 AS valid
    FROM master_list e JOIN ${shared/series} s ON s.scheme_code = $code(e.scheme_code)
    WHERE e.isin IS NOT NULL
),
new_keys AS (
    SELECT min(batch_no) AS first_batch
    FROM offers o ANTI JOIN fund_navs n ON n.isin = o.fund AND n.nav_date = o.nav_date
    WHERE valid
    GROUP BY fund, nav_date
),
batches AS (
    SELECT batch_no, max(row_id) AS last_row_id,
           last(nav_date ORDER BY row_id, nav_date) AS last_date, count(*) AS offered,
           count(*) FILTER (NOT valid) AS rejected, count(*) FILTER (valid) AS upserted,
           (SELECT count(*) FROM new_keys WHERE first_batch = batch_no) AS inserted
    FROM offers
    GROUP BY batch_no
)
SELECT *, (SELECT count(DISTINCT (isin, nav_date)) FROM fund_navs)
              + sum(inserted) OVER (ORDER BY batch_no)::BIGINT AS table_keys
FROM batches
