WITH texts AS (
    SELECT row_number() OVER () AS line, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT line, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n
    FROM occurrences GROUP BY ALL HAVING count(DISTINCT line) >= 3
), overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counted AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM sources JOIN overall USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), rated AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counted
), distances AS (
    SELECT lang, own.source, other.source AS item,
           sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM rated own JOIN rated other USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, own.source, other.source AS item
          FROM sources own JOIN sources other USING (lang) WHERE own.source <> other.source)
    LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM rated WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
