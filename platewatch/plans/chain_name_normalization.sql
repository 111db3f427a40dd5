-- Chain key: case folded (final sigma as sigma), apostrophes and dots removed, other punctuation to blanks, stop words dropped (all words kept if none remain).
WITH named AS (
  SELECT DISTINCT dba, camis FROM inspections WHERE dba IS NOT NULL AND camis IS NOT NULL
), keyed AS (
  SELECT dba, camis,
         list_filter(string_split(trim(regexp_replace(regexp_replace(replace(lower(dba), 'ς', 'σ'), '[''’‘`.]', '', 'g'), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')), ' '), lambda w: w <> '') AS words
  FROM named
), chained AS (
  SELECT dba, camis,
         CASE WHEN len(list_filter(words, lambda w: w NOT IN ('a', 'an', 'and', 'at', 'co', 'company', 'corp', 'corporation',
                                                       'inc', 'incorporated', 'llc', 'ltd', 'of', 'the'))) > 0
              THEN array_to_string(list_filter(words, lambda w: w NOT IN ('a', 'an', 'and', 'at', 'co', 'company', 'corp',
                                                                     'corporation', 'inc', 'incorporated', 'llc', 'ltd',
                                                                     'of', 'the')), ' ')
              ELSE array_to_string(words, ' ') END AS chain_key
  FROM keyed
)
SELECT n.dba, n.chain_key, n.name_locations, k.chain_variants, k.chain_locations
FROM (SELECT dba, chain_key, count(*) AS name_locations FROM chained GROUP BY dba, chain_key) n
JOIN (SELECT chain_key, count(DISTINCT dba) AS chain_variants, count(DISTINCT camis) AS chain_locations
      FROM chained GROUP BY chain_key) k ON n.chain_key = k.chain_key
