"""Reference implementations of the spelling and collocation queries in DuckDB SQL."""

import string

_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

WORD_OCCURRENCES = f"""
    SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-zÀ-ÿ]+')) AS word FROM documents
"""

# Expects a preceding CTE named `uses`, with one row per occurrence of a `word`.
SPELLING_VARIANT_CTES = """
    words AS (SELECT word, count(*) AS n FROM uses WHERE len(word) >= 7 GROUP BY ALL HAVING n >= 2),
    shortened AS (
        SELECT word, gap, word[:gap] || word[gap + 2:] AS rest
        FROM (SELECT word, unnest(range(len(word))) AS gap FROM words)
    ),
    pairs(word, other) AS (
        SELECT a.word, b.word FROM shortened a JOIN shortened b USING (gap, rest)
        WHERE a.word != b.word
        UNION SELECT word, rest FROM shortened
        UNION SELECT rest, word FROM shortened
    ),
    near AS (
        SELECT p.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
               max(n) AS best_n
        FROM pairs p JOIN words w ON other = w.word GROUP BY ALL
    ),
    forms AS MATERIALIZED (
        SELECT word, n, ifnull(n_near, 0) AS n_near, if(best_n >= 10 * n, best, NULL) AS form,
               if(best_n >= 10 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN near USING (word)
    ),
    paths(word, root, further) AS (
        SELECT word, word, form FROM forms
        UNION ALL SELECT p.word, f.word, f.form FROM paths p JOIN forms f ON f.word = p.further
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN paths USING (word)
    WHERE further IS NULL
"""

SPELLING_VARIANTS = (
    f"WITH RECURSIVE uses AS ({WORD_OCCURRENCES}), {SPELLING_VARIANT_CTES}"
)

RANKED_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT ifnull(lang, 'und') AS lang,
               regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')),
                                  '[^\x20\x09]+') AS words
        FROM documents
    ),
    phrases AS (
        SELECT lang, size,
               unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
    ),
    frequent AS MATERIALIZED (
        SELECT lang, size, phrase, count(*) AS a FROM phrases GROUP BY ALL HAVING a >= 100
    ),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL),
    absorbed AS (
        SELECT lang, phrase[i:j] AS phrase, a FROM frequent, range(1, 6) s(i), range(1, 6) e(j)
        WHERE i < j AND j <= size AND j - i + 1 < size
    ),
    cuts AS (
        SELECT *, unnest(range(1, size)) AS k
        FROM frequent ANTI JOIN absorbed USING (lang, phrase, a)
    ),
    weakest AS (
        SELECT c.lang, array_to_string(c.phrase, ' ') AS joined, c.a, head.a AS l, tail.a AS r, n,
               (1000::HUGEINT * c.a * n // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts c JOIN totals USING (lang)
        JOIN frequent head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
        JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = c.phrase[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, joined) AS rank,
           joined AS phrase, a, l, r, n, score
    FROM weakest QUALIFY rank <= 2000
"""
