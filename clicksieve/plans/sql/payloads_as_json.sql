-- Each distinct payload respelled as JSON, or null if that fails. Strings are decoded and quoted
-- anew; between strings, JSON's own words are spoilt and Python's take their place.
WITH respelled AS (
    SELECT properties,
           array_to_string([
               CASE WHEN length(token) > 1 AND token[1] IN ('"', chr(39)) THEN
                   to_json(coalesce(array_to_string([
                       CASE WHEN piece[1] <> '\' THEN piece
                            WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                            WHEN piece[2] = 'n' THEN chr(10)
                            WHEN piece[2] = 'r' THEN chr(13)
                            WHEN piece[2] = 't' THEN chr(9)
                            WHEN piece[2] IN ('\', '"', chr(39)) THEN piece[2]
                            ELSE piece
                       END
                       FOR piece IN regexp_extract_all(
                           token[2:-2],
                           '\\(x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8}|.)|[^\\]+')
                   ], ''), ''))::VARCHAR
               ELSE
                   regexp_replace(token, 'null|true|false|(?i:nan|inf)', '?', 'g')
                       .replace('None', 'null').replace('True', 'true').replace('False', 'false')
               END
               FOR token IN regexp_extract_all(
                   properties, $$'([^'\\]|\\.)*'|"([^"\\]|\\.)*"|[^'"]+|['"]$$)
           ], '') AS spelling
    FROM (SELECT DISTINCT properties FROM activity_raw WHERE properties IS NOT NULL)
)
SELECT properties, CASE WHEN json_valid(spelling) THEN spelling END AS document
FROM respelled
