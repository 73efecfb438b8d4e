WITH series AS MATERIALIZED ${shared/series}, anchors AS ${shared/last_prices}
SELECT * FROM ${shared/lookbacks}
