-- Restaurants to refile: Pizza counts as Italian, and a name word marks a cuisine (3 chains or more, share >= 0.75).
WITH rows AS (
  SELECT camis, dba, cuisine_description,
         coalesce(record_date, inspection_date, TIMESTAMP '0001-01-01 00:00:00') AS recorded,
         coalesce(inspection_date, TIMESTAMP '0001-01-01 00:00:00') AS inspected
  FROM inspections
  WHERE camis IS NOT NULL AND cuisine_description IS NOT NULL AND dba IS NOT NULL
), latest AS (
  SELECT camis, arg_max(dba, (recorded, inspected, cuisine_description, dba)) AS dba,
         arg_max(cuisine_description, (recorded, inspected, cuisine_description, dba)) AS cuisine_description
  FROM rows GROUP BY camis
), named AS (
  SELECT *, CASE cuisine_description WHEN 'Pizza' THEN 'Italian' ELSE cuisine_description END AS refiled,
         list_filter(string_split(trim(regexp_replace(regexp_replace(replace(lower(dba), 'ς', 'σ'), '[''’‘`.]', '', 'g'), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')), ' '), lambda w: w <> '') AS every
  FROM latest
), keyed AS (
  SELECT *, list_filter(every, lambda w: w NOT IN ('a', 'an', 'and', 'at', 'co', 'company', 'corp', 'corporation', 'inc',
                                                'incorporated', 'llc', 'ltd', 'of', 'the')) AS kept
  FROM named
), words AS (
  SELECT camis, refiled, array_to_string(CASE WHEN len(kept) > 0 THEN kept ELSE every END, ' ') AS chain,
         unnest(list_distinct(kept)) AS word
  FROM keyed
), per_cuisine AS (
  SELECT word, refiled, count(DISTINCT chain) AS n,
         sum(count(DISTINCT chain)) OVER (PARTITION BY word) AS support,
         row_number() OVER (PARTITION BY word ORDER BY count(DISTINCT chain) DESC, refiled) AS top
  FROM words GROUP BY word, refiled
), markers AS (
  SELECT word, refiled AS marker_cuisine, support, n / support AS share
  FROM per_cuisine WHERE top = 1 AND support >= 3 AND n >= 0.75 * support
), best AS (
  SELECT w.camis, arg_max(marker_cuisine, (m.share, m.support, m.word)) AS marker_cuisine,
         arg_max(m.word, (m.share, m.support, m.word)) AS word,
         arg_max(m.support, (m.share, m.support, m.word)) AS support,
         arg_max(m.share, (m.share, m.support, m.word)) AS share
  FROM words w JOIN markers m ON w.word = m.word
  WHERE m.marker_cuisine <> w.refiled
  GROUP BY w.camis
)
SELECT k.camis, k.dba, k.cuisine_description, coalesce(b.marker_cuisine, k.refiled) AS suggested_cuisine,
       b.word, b.support, b.share
FROM keyed k LEFT JOIN best b ON k.camis = b.camis
WHERE coalesce(b.marker_cuisine, k.refiled) <> k.cuisine_description
