"""Reference SQL (DuckDB) for the text jobs in :mod:`.text`."""

_L = "l AS (SELECT DISTINCT * FROM text_lines)"

_WORDS = f"""{_L},
t AS (SELECT seq, arrivedMs, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')
             AS toks FROM l),
words AS (SELECT seq, arrivedMs, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t)"""

TOKENIZE_WORDS_SQL = f"WITH {_WORDS} SELECT seq, pos, word FROM words"

_WS = "[ \\t\\n\\x0B\\f\\r]"

_SPACES = f"""{_L},
t AS (SELECT seq, arrivedMs,
             CASE WHEN regexp_full_match(line, '{_WS}+') THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}') END AS toks FROM l),
spaces AS (SELECT seq, arrivedMs, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t)"""

TOKENIZE_WHITESPACE_SQL = f"WITH {_SPACES} SELECT seq, pos, word FROM spaces"

BATCH_WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
WITH {_WORDS}
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM words"""

SIDE_OUTPUT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS count FROM words WHERE length(word) <= 5 GROUP BY word"

SOCKET_WINDOW_WORD_COUNT_SQL = f"""
WITH {_SPACES}
SELECT word, epoch_ms(arrivedMs - arrivedMs % 5000) AS windowStart, count(*) AS count
FROM spaces GROUP BY word, arrivedMs - arrivedMs % 5000"""
