-- uses: latest_grade, cuisine_violation_ranks, violations_per_year, violations_per_season, top_violations_per_boro, chain_violations
SELECT r.request_id, r.panel, CAST(CASE
  WHEN r.panel = 'map' THEN CASE WHEN coalesce(r.boro, '') = '' OR coalesce(r.cuisine_description, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM latest_grade l WHERE l.boro = r.boro AND l.cuisine_description = r.cuisine_description
       AND regexp_full_match(l.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       AND regexp_full_match(l.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) END
  WHEN r.panel = 'ranking' THEN CASE WHEN coalesce(r.cuisine_description, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM cuisine_violation_ranks c WHERE c."rank" <= 5
       AND (r.cuisine_description = 'All' OR c.cuisine_description = r.cuisine_description)) END
  WHEN r.panel = 'year_trend' THEN CASE WHEN coalesce(r.violation_code, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM violations_per_year v WHERE v.violation_code = r.violation_code) END
  WHEN r.panel = 'season_trend' THEN CASE WHEN coalesce(r.violation_code, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM violations_per_season v WHERE v.violation_code = r.violation_code) END
  WHEN r.panel = 'shares' THEN CASE WHEN coalesce(r.boro, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM top_violations_per_boro t WHERE t.boro = r.boro) END
  WHEN r.panel = 'chain' THEN CASE WHEN coalesce(r.dba, '') = '' THEN 0 ELSE
    (SELECT count(*) FROM chain_violations c WHERE c.dba = r.dba) END
  WHEN r.panel = 'dictionary' THEN CASE WHEN coalesce(r.violation_code, '') = '' THEN 0 ELSE
    (SELECT count(DISTINCT violation_code) FROM latest_grade l WHERE l.violation_code = r.violation_code) END
  ELSE 0 END AS BIGINT) AS shown
FROM panel_requests r
