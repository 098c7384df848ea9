"""Reference SQL (DuckDB dialect) for the report jobs.

Each constant is one self-contained DuckDB query over views named like the
store's tables (text_files, text_lines, load_batches, stop_lists,
scrub_patterns, archived_counts, legacy_reports). Tests run them with DuckDB
and compare the rows with what the Spark jobs return. They restate each
job's rules independently of the Spark code.

DuckDB regexes are RE2. The scrub sets used here ('punct': \\, \\. \\[ \\],
'possessive': 's then ') mean the same in RE2 and Java.
"""

from __future__ import annotations

# Scrub set 'punct' in its list order, and the stop list of the reports.
PUNCT_PATTERNS = (r"\,", r"\.", r"\[", r"\]")
STOP_LIST = "english"


def _lower(expr: str) -> str:
    """Full Unicode lowercasing, as Spark's lower does it.

    DuckDB's lower maps characters one by one; Unicode's full mapping also
    turns 'İ' into 'i' plus a combining dot above, and a capital sigma that
    ends a word into the final form 'ς'.
    """
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
            r"'(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))")


def _scrub(expr: str, patterns) -> str:
    for p in patterns:
        expr = f"regexp_replace({expr}, '{p}', ' ', 'g')"
    return expr


def _corpus_ctes(patterns=PUNCT_PATTERNS, stop_list: str | None = STOP_LIST, min_len: int = 3,
                 drop_ints: bool = True, first_arrival: bool = False, batches: str = "load_batches") -> str:
    """CTEs: files, corpus_rows, corpus_lines, tokens (all tokens with
    position), kept (tokens under the given rules).

    first_arrival: the rows of an arrival stream instead of the loaded
    corpus (no batch rules; per key the earliest arrival, then the smallest
    batch id). batches: the table or subquery of load batches to go by."""
    if first_arrival:
        order, batch_rule = "l.arrived_at, l.batch_id", ""
    else:
        order = "l.arrived_at DESC, l.batch_id DESC"
        batch_rule = "WHERE l.batch_id IN (SELECT batch_id FROM " + batches + " WHERE lower(status) = 'committed')"
    keep = ["true"]
    if min_len > 1:
        keep.append(f"length(word) >= {min_len}")
    if drop_ints:
        keep.append("NOT regexp_full_match(word, '[-+]?[0-9]*')")
    if stop_list is not None:
        keep.append(
            f"word NOT IN (SELECT entry FROM stop_lists WHERE list_name = '{stop_list}' AND length(entry) > 0)"
        )
    return f"""
WITH files AS (
  SELECT file_id, uri, collection, lang, name AS file_name,
         starts_with(name, '_') OR starts_with(name, '.') AS hidden,
         CASE WHEN length(replace(left(name, greatest(length(name) - 4, 0)), '-', '')) > 0
              THEN replace(left(name, greatest(length(name) - 4, 0)), '-', '') ELSE name END AS label
  FROM (SELECT *, url_decode(regexp_extract(uri, '[^/]*$')) AS name FROM text_files)
),
corpus_rows AS (
  SELECT * FROM (
    SELECT l.*, f.file_name,
           row_number() OVER (PARTITION BY l.file_id, l.line_no ORDER BY {order}) AS rn
    FROM text_lines l
    JOIN files f ON f.file_id = l.file_id AND NOT f.hidden
    {batch_rule}
  ) WHERE rn = 1
),
split_rows AS (
  SELECT file_id, file_name, line_no, written_at, arrived_at, batch_id,
         string_split_regex(regexp_replace(
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
           '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
  FROM corpus_rows WHERE line IS NOT NULL
),
corpus_lines AS (
  SELECT file_id, file_name, line_no, written_at, arrived_at, batch_id,
         CAST(generate_subscripts(parts, 1) AS BIGINT) AS piece, unnest(parts) AS line
  FROM split_rows
),
token_lists AS (
  SELECT file_id, file_name, line_no, piece, written_at, arrived_at,
         regexp_extract_all({_scrub(_lower('line'), patterns)}, '[^ \\t\\n\\r\\f]+') AS toks
  FROM corpus_lines
),
tokens AS (
  SELECT file_id, file_name, line_no, piece, written_at, arrived_at,
         CAST(generate_subscripts(toks, 1) AS BIGINT) AS pos, unnest(toks) AS word
  FROM token_lists
),
kept AS (
  SELECT * FROM tokens WHERE {' AND '.join(keep)}
)"""


CORPUS = _corpus_ctes()
FILE_RULES = _corpus_ctes(min_len=1, drop_ints=False)
PLAIN = _corpus_ctes(patterns=(), stop_list=None)

CORPUS_TOP_WORDS_SQL = CORPUS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS BIGINT) AS rank, word, count(*) AS cnt
FROM kept GROUP BY word QUALIFY rank <= 100
"""

CORPUS_TOP_WORDS_PLAIN_SQL = PLAIN + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS BIGINT) AS rank, word, count(*) AS cnt
FROM kept GROUP BY word QUALIFY rank <= 100
"""

WORD_COUNTS_SQL = CORPUS + """
SELECT word, count(*) AS cnt FROM kept GROUP BY word
"""

KEPT_TOKEN_TOTAL_SQL = CORPUS + """
SELECT count(*) AS input_words FROM kept
"""

SORT_BY_COUNT_DESC_SQL = CORPUS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS BIGINT) AS rank, word, count(*) AS cnt
FROM kept GROUP BY word
"""

WORD_COUNTS_BY_FILE_SQL = FILE_RULES + """
SELECT file_name, word, count(*) AS cnt FROM kept GROUP BY file_name, word
"""

COUNT_TABLE_ROUNDTRIP_SQL = WORD_COUNTS_BY_FILE_SQL


def _file_top(ctes: str) -> str:
    return ctes + """,
per_doc AS (SELECT file_name, word, count(*) AS cnt FROM kept GROUP BY file_name, word),
labelled AS (SELECT p.*, (SELECT any_value(label) FROM files f WHERE f.file_name = p.file_name) AS label FROM per_doc p)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY cnt DESC, word, file_name) AS BIGINT) AS rank,
       word, cnt
FROM labelled QUALIFY rank <= 100
"""


FILE_TOP_WORDS_SQL = _file_top(FILE_RULES)
FILE_TOP_WORDS_FILTERED_SQL = _file_top(CORPUS)

FREQUENCY_REPORT_SQL = f"""
SELECT 'corpus' AS report, CAST(NULL AS VARCHAR) AS label, rank, word, cnt FROM ({CORPUS_TOP_WORDS_SQL})
UNION ALL
SELECT 'by_file' AS report, label, rank, word, cnt FROM ({FILE_TOP_WORDS_SQL})
"""

CORPUS_RANKING_FILE_SQL = f"""
SELECT rank AS line_no, format('{{}}: {{}}, {{}}', rank, word, cnt) AS value FROM ({CORPUS_TOP_WORDS_SQL})
"""

PER_LABEL_RANKING_FILES_SQL = f"""
SELECT label, rank AS line_no, format('{{}}: {{}}, {{}}', rank, word, cnt) AS value FROM ({FILE_TOP_WORDS_SQL})
"""

COLLECTION_TOP_WORDS_SQL = CORPUS + """,
counts AS (
  SELECT f.collection, k.word, count(*) AS cnt FROM kept k JOIN files f USING (file_id)
  WHERE f.collection IS NOT NULL GROUP BY 1, 2
)
SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word) AS BIGINT) AS rank,
       word, cnt
FROM counts QUALIFY rank <= 20
"""

LANGUAGE_TOP_WORDS_SQL = _corpus_ctes(stop_list=None) + """,
stops AS (
  SELECT DISTINCT CASE list_name WHEN 'english' THEN 'en' WHEN 'german' THEN 'de'
                  WHEN 'french' THEN 'fr' WHEN 'latin' THEN 'la' END AS lang, entry AS word
  FROM stop_lists WHERE list_name IN ('english', 'german', 'french', 'latin') AND length(entry) > 0
),
counts AS (
  SELECT coalesce(lower(trim(f.lang)), 'und') AS lang, k.word, count(*) AS cnt
  FROM kept k JOIN files f USING (file_id)
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.lang = coalesce(lower(trim(f.lang)), 'und') AND s.word = k.word)
  GROUP BY 1, 2
)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
FROM counts QUALIFY rank <= 20
"""


RAW = _corpus_ctes(stop_list=None, min_len=1, drop_ints=False)
UNSCRUBBED = _corpus_ctes(patterns=(), stop_list=None, min_len=1, drop_ints=False)

FILE_NAMES_AND_LABELS_SQL = CORPUS + """
SELECT file_id, file_name, hidden, label FROM files
"""

LABEL_COLLISIONS_SQL = CORPUS + """
SELECT label, count(DISTINCT file_name) AS n_names, count(DISTINCT file_id) AS n_files,
       list_sort(list(DISTINCT file_name)) AS names
FROM files WHERE NOT hidden GROUP BY label HAVING count(DISTINCT file_name) >= 2
"""

LOAD_STOP_WORDS_SQL = """
SELECT entry AS word, min(line_no) AS first_line FROM stop_lists
WHERE list_name = 'english' AND length(entry) > 0 GROUP BY entry
"""

INGEST_CORPUS_LINES_SQL = CORPUS + """
SELECT file_id, file_name, line_no, piece, line FROM corpus_lines
"""

_SCANNED = CORPUS + """,
scanned AS (
  SELECT f.file_name, f.uri, string_split_regex(regexp_replace(
           CASE WHEN starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END,
           '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
  FROM text_lines l JOIN files f ON f.file_id = l.file_id AND NOT f.hidden
  WHERE l.line IS NOT NULL
),
scanned_lines AS (SELECT file_name, uri, unnest(parts) AS line FROM scanned)"""

LINE_SCAN_SQL = _SCANNED + """
SELECT file_name, line FROM scanned_lines
"""

MULTI_PATH_SCAN_SQL = _SCANNED + """
SELECT file_name, count(*) AS n_lines FROM (
  SELECT file_name FROM scanned_lines WHERE starts_with(regexp_replace(uri, '^file://', ''), '/corpora/drama/')
  UNION ALL
  SELECT file_name FROM scanned_lines WHERE starts_with(regexp_replace(uri, '^file://', ''), '/corpora/')
) GROUP BY file_name
"""

_LEGACY = """
WITH lines AS (
  SELECT report_id, line_no, any_value(label) AS label, any_value(line) AS line
  FROM legacy_reports GROUP BY report_id, line_no
),
tagged AS (
  SELECT *, regexp_full_match(line, '([0-9]+): ([^ \\t\\n\\x0B\\f\\r]+), ([0-9]+)') AS ok FROM lines
),
parsed AS (
  SELECT report_id, label, line_no,
         TRY_CAST(regexp_extract(line, '^([0-9]+): ', 1) AS BIGINT) AS rank,
         regexp_extract(line, '^[0-9]+: (.*), [0-9]+$', 1) AS word,
         TRY_CAST(regexp_extract(line, ', ([0-9]+)$', 1) AS BIGINT) AS cnt
  FROM tagged WHERE ok
)"""

PARSE_LEGACY_REPORTS_SQL = _LEGACY + """
SELECT report_id, label, line_no, rank, word, cnt FROM parsed WHERE rank IS NOT NULL AND cnt IS NOT NULL
"""

_VALIDATION = """,
ordered AS (
  SELECT report_id, word,
         rank = row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS rank_ok,
         coalesce(cnt <= lag(cnt) OVER (PARTITION BY report_id ORDER BY line_no), true) AS cnt_ok
  FROM parsed WHERE rank IS NOT NULL AND cnt IS NOT NULL
),
agg AS (
  SELECT report_id, count(*) AS n_parsed, bool_and(rank_ok) AS ranks_ok, bool_and(cnt_ok) AS counts_ok,
         count(DISTINCT word) = count(*) AS words_ok
  FROM ordered GROUP BY report_id
),
reps AS (SELECT report_id, count(DISTINCT line_no) AS n_lines FROM lines GROUP BY report_id),
validation AS (
  SELECT r.report_id, r.n_lines, coalesce(a.n_parsed, 0) AS n_parsed,
         coalesce(a.ranks_ok, true) AS ranks_ok, coalesce(a.counts_ok, true) AS counts_ok,
         coalesce(a.words_ok, true) AS words_ok,
         coalesce(a.n_parsed, 0) = r.n_lines AND coalesce(a.n_parsed, 0) > 0
           AND coalesce(a.ranks_ok, true) AND coalesce(a.counts_ok, true) AND coalesce(a.words_ok, true) AS valid
  FROM reps r LEFT JOIN agg a USING (report_id)
)"""

VALIDATE_LEGACY_REPORTS_SQL = _LEGACY + _VALIDATION + """
SELECT * FROM validation
"""

PENDING_BATCHES_SQL = """
WITH b AS (SELECT batch_id, lower(status) AS status, retry_of FROM load_batches),
todo AS (
  SELECT batch_id, status, 'unfinished' AS reason FROM b WHERE status = 'running'
  UNION ALL
  SELECT batch_id, status, 'failed_no_retry' FROM b WHERE status = 'failed'
    AND batch_id NOT IN (SELECT retry_of FROM b WHERE status = 'committed' AND retry_of IS NOT NULL)
)
SELECT t.batch_id, t.status, (SELECT count(*) FROM text_lines l WHERE l.batch_id = t.batch_id) AS n_rows, t.reason
FROM todo t
"""

DUPLICATE_LINE_DELIVERIES_SQL = """
WITH c AS (SELECT batch_id FROM load_batches WHERE lower(status) = 'committed'),
r AS (SELECT l.*, l.batch_id IN (SELECT batch_id FROM c) AS committed FROM text_lines l)
SELECT file_id, line_no, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT CASE WHEN committed THEN batch_id END) AS n_committed_batches,
       arg_max(batch_id, CASE WHEN committed THEN (epoch_us(arrived_at), batch_id) END) AS kept_batch
FROM r GROUP BY file_id, line_no HAVING count(*) >= 2
"""

ARRIVAL_LAG_REPORT_SQL = """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(written_at) > 7200000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(written_at) < 0) AS n_early,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(written_at)) / 1000000) AS BIGINT) AS max_lag_s
FROM text_lines GROUP BY 1
"""

REGEX_SCRUB_SQL = CORPUS + f"""
SELECT file_id, line_no, piece,
       regexp_replace(regexp_replace({_lower('line')}, '''s', ' ', 'g'), '''', ' ', 'g') AS line
FROM corpus_lines
"""

WHITESPACE_TOKENIZE_SQL = CORPUS + """,
t AS (SELECT file_id, line_no, piece, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM corpus_lines)
SELECT file_id, line_no, piece, CAST(generate_subscripts(toks, 1) AS BIGINT) AS pos, unnest(toks) AS token FROM t
"""

TOKEN_TABLE_SQL = CORPUS + """
SELECT file_id, line_no, piece, pos, word FROM kept
"""

MERGE_PARTIAL_COUNTS_SQL = """
SELECT file_label, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM archived_counts GROUP BY file_label, word
"""

UPSERT_ARCHIVED_COUNTS_SQL = FILE_RULES + """,
fresh AS (
  SELECT f.label AS file_label, k.word, count(*) AS cnt
  FROM kept k JOIN (SELECT DISTINCT file_name, label FROM files) f USING (file_name)
  GROUP BY 1, 2
),
latest AS (
  SELECT file_label, max((saved_at, snapshot_id)) AS v FROM archived_counts GROUP BY file_label
),
state AS (
  SELECT a.file_label, a.word, CAST(sum(a.cnt) AS BIGINT) AS cnt
  FROM archived_counts a JOIN latest l ON a.file_label IS NOT DISTINCT FROM l.file_label
   AND (a.saved_at, a.snapshot_id) = l.v
  GROUP BY 1, 2
)
SELECT file_label, word, cnt, 'fresh' AS source FROM fresh
UNION ALL
SELECT file_label, word, cnt, 'archive' FROM state
WHERE file_label IS NULL OR file_label NOT IN (SELECT file_label FROM fresh)
"""

DOCUMENT_FREQUENCY_SQL = CORPUS + """
SELECT word, count(DISTINCT file_name) AS df, count(*) AS cnt FROM kept GROUP BY word
"""

FILE_TOKEN_STATS_SQL = CORPUS + f""",
raw AS (
  SELECT file_name, count(*) AS n_lines,
         CAST(sum(len(regexp_extract_all({_lower('line')}, '[^ \\t\\n\\r\\f]+'))) AS BIGINT) AS n_tokens
  FROM corpus_lines GROUP BY file_name
),
k AS (SELECT file_name, count(*) AS n_kept, count(DISTINCT word) AS n_distinct FROM kept GROUP BY file_name)
SELECT r.file_name, r.n_lines, r.n_tokens, coalesce(k.n_kept, 0) AS n_kept, coalesce(k.n_distinct, 0) AS n_distinct,
       CASE WHEN coalesce(k.n_kept, 0) > 0 THEN k.n_distinct / k.n_kept END AS ttr
FROM raw r LEFT JOIN k USING (file_name)
"""

WORDS_IN_ALL_FILES_SQL = CORPUS + """,
pd AS (SELECT file_name, word, count(*) AS cnt FROM kept GROUP BY 1, 2),
n AS (SELECT count(DISTINCT file_name) AS n FROM pd)
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, min(cnt) AS min_doc_cnt, any_value((SELECT n FROM n)) AS n_docs
FROM pd GROUP BY word HAVING count(*) = (SELECT n FROM n)
"""

HAPAX_WORDS_SQL = CORPUS + """
SELECT word, any_value(file_name) AS file_name, any_value(line_no) AS line_no, any_value(piece) AS piece
FROM kept GROUP BY word HAVING count(*) = 1
"""

LANGUAGE_VOCABULARY_SQL = CORPUS + """
SELECT coalesce(lower(trim(f.lang)), 'und') AS lang, count(DISTINCT k.file_name) AS n_files,
       count(*) AS n_tokens, count(DISTINCT k.word) AS n_distinct
FROM kept k JOIN files f ON f.file_id = k.file_id
GROUP BY 1
"""

WORD_LENGTH_DISTRIBUTION_SQL = RAW + """
SELECT CAST(length(word) AS BIGINT) AS length, count(*) AS n_tokens, count(DISTINCT word) AS n_distinct
FROM tokens GROUP BY 1
"""

CORPUS_STOP_WORD_CANDIDATES_SQL = RAW + """,
n AS (SELECT count(DISTINCT file_name) AS n FROM tokens)
SELECT word, count(DISTINCT file_name) AS df, count(DISTINCT file_name) / any_value((SELECT n FROM n)) AS share,
       count(*) AS cnt
FROM tokens
WHERE word NOT IN (SELECT entry FROM stop_lists WHERE list_name = 'english')
GROUP BY word HAVING count(DISTINCT file_name) / any_value((SELECT n FROM n)) >= 0.9
"""

STOPWORD_COVERAGE_SQL = RAW + """,
total AS (SELECT count(*) AS n FROM tokens),
wc AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
entries AS (SELECT DISTINCT list_name, entry FROM stop_lists WHERE length(entry) > 0),
removed AS (SELECT e.list_name, sum(w.cnt) AS n FROM entries e JOIN wc w ON w.word = e.entry GROUP BY 1)
SELECT l.list_name, (SELECT n FROM total) AS n_tokens, CAST(coalesce(r.n, 0) AS BIGINT) AS n_removed,
       CASE WHEN (SELECT n FROM total) > 0 THEN coalesce(r.n, 0) / (SELECT n FROM total) END AS removed_share
FROM (SELECT DISTINCT list_name FROM stop_lists) l LEFT JOIN removed r USING (list_name)
"""

DAILY_WORD_COUNTS_SQL = CORPUS + """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS cnt FROM kept GROUP BY 1, 2
"""

VOCABULARY_GROWTH_SQL = CORPUS + """,
d AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word FROM kept),
days AS (SELECT day, count(*) AS n_tokens FROM d GROUP BY day),
firsts AS (SELECT word, min(day) AS day FROM d GROUP BY word),
new AS (SELECT day, count(*) AS n_new FROM firsts GROUP BY day)
SELECT day, n_tokens, coalesce(n_new, 0) AS n_new,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY day) AS BIGINT) AS n_cumulative
FROM days LEFT JOIN new USING (day)
"""

TF_IDF_TOP_TERMS_SQL = CORPUS + """,
pd AS (SELECT file_name, word, count(*) AS tf FROM kept GROUP BY 1, 2),
n AS (SELECT count(DISTINCT file_name) AS n FROM pd),
dfs AS (SELECT word, count(*) AS df FROM pd GROUP BY word),
scored AS (SELECT p.file_name, p.word, p.tf, d.df, p.tf * ln((SELECT n FROM n) / d.df) AS score
           FROM pd p JOIN dfs d USING (word))
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS BIGINT) AS rank,
       word, tf, df, score
FROM scored QUALIFY rank <= 10
"""

CHARACTERISTIC_WORDS_SQL = CORPUS + """,
gc AS (
  SELECT f.collection, k.word, count(*) AS a FROM kept k JOIN files f USING (file_id)
  WHERE f.collection IS NOT NULL GROUP BY 1, 2
),
wt AS (SELECT word, sum(a) AS t FROM gc GROUP BY word),
ct AS (SELECT collection, sum(a) AS c FROM gc GROUP BY collection),
g AS (SELECT sum(a) AS n FROM gc),
x AS (
  SELECT gc.collection, gc.word, gc.a, wt.t - gc.a AS b, CAST(ct.c AS DOUBLE) AS c,
         CAST((SELECT n FROM g) - ct.c AS DOUBLE) AS d
  FROM gc JOIN wt USING (word) JOIN ct USING (collection)
),
s AS (
  SELECT collection, word, a, b,
         2 * ((CASE WHEN a > 0 THEN a * ln(a / (c * (a + b) / (c + d))) ELSE 0 END)
            + (CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END)) AS g2
  FROM x WHERE d = 0 OR a / c > b / d
)
SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY g2 DESC, word) AS BIGINT) AS rank,
       word, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, g2
FROM s QUALIFY rank <= 10
"""

ZIPF_EXPONENT_FIT_SQL = CORPUS + """,
r AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, count(*) AS cnt
  FROM kept GROUP BY word QUALIFY rank <= 1000
)
SELECT count(*) AS n_points,
       CASE WHEN count(*) >= 2 THEN regr_slope(ln(cnt), ln(rank)) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(ln(cnt), ln(rank)) END AS intercept,
       CASE WHEN count(*) >= 2 THEN -regr_slope(ln(cnt), ln(rank)) END AS exponent,
       CASE WHEN count(*) >= 2 THEN regr_r2(ln(cnt), ln(rank)) END AS r2
FROM r
"""

REPORT_RANK_CHANGES_SQL = CORPUS + ",\n" + _LEGACY.replace("WITH lines AS", "lines AS", 1) + _VALIDATION + """,
new AS (
  SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS BIGINT) AS new_rank, count(*) AS new_cnt
  FROM kept GROUP BY word
)
SELECT p.report_id, p.word, p.rank AS old_rank, p.cnt AS old_cnt, n.new_rank, n.new_cnt,
       p.rank - n.new_rank AS delta
FROM parsed p
JOIN validation v ON v.report_id = p.report_id AND v.valid
LEFT JOIN new n ON n.word = p.word
WHERE p.label IS NULL AND p.rank IS NOT NULL AND p.cnt IS NOT NULL
"""

ROLLUP_CONSISTENCY_CHECK_SQL = FILE_RULES + """,
by_file AS (SELECT word, sum(cnt) AS s FROM (SELECT file_name, word, count(*) AS cnt FROM kept GROUP BY 1, 2)
            GROUP BY word),
direct AS (SELECT word, count(*) AS c FROM kept GROUP BY word)
SELECT count(*) AS n_words, count(*) FILTER (WHERE s IS DISTINCT FROM c) AS n_mismatched,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS total_by_file, CAST(coalesce(sum(c), 0) AS BIGINT) AS total_direct
FROM by_file FULL JOIN direct USING (word)
"""

INCREMENTAL_WORD_COUNTS_SQL = WORD_COUNTS_SQL

_PAIRS = CORPUS + """,
v AS (SELECT file_name, word, count(*) AS cnt FROM kept GROUP BY 1, 2),
n AS (SELECT file_name, sqrt(sum(cnt * cnt)) AS norm FROM v GROUP BY 1 HAVING sum(cnt * cnt) > 0),
dots AS (
  SELECT a.file_name AS d1, b.file_name AS d2, sum(a.cnt * b.cnt) AS dot
  FROM v a JOIN v b ON a.word = b.word AND a.file_name <> b.file_name GROUP BY 1, 2
),
pairs AS (
  SELECT n1.file_name AS d1, n2.file_name AS d2, coalesce(dots.dot, 0) / (n1.norm * n2.norm) AS sim
  FROM n n1 JOIN n n2 ON n1.file_name <> n2.file_name
  LEFT JOIN dots ON dots.d1 = n1.file_name AND dots.d2 = n2.file_name
)"""

MOST_SIMILAR_FILE_SQL = _PAIRS + """
SELECT d1 AS file_name, d2 AS nearest, sim AS similarity FROM pairs
QUALIFY row_number() OVER (PARTITION BY d1 ORDER BY sim DESC, d2) = 1
"""

SIMILAR_FILE_GROUPS_SQL = _PAIRS.replace("WITH files AS", "WITH RECURSIVE files AS", 1) + """,
edges AS (SELECT d1 AS a, d2 AS b FROM pairs WHERE sim >= 0.8 - 1e-12),
reach(v, r) AS (
  SELECT file_name, file_name FROM n
  UNION
  SELECT reach.v, edges.b FROM reach JOIN edges ON edges.a = reach.r
),
groups AS (SELECT v AS file_name, min(r) AS group_id FROM reach GROUP BY v)
SELECT file_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

SEARCH_DOCUMENTS_SQL = CORPUS + """,
counts AS (SELECT file_id, word, count(*) AS cnt FROM kept GROUP BY ALL),
docs AS (SELECT file_id, sum(cnt) AS len FROM counts GROUP BY file_id),
df AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
queries AS (
  SELECT DISTINCT file_id AS query_id, word FROM kept
  WHERE (file_id, line_no, piece) IN (SELECT (file_id, m.line_no, m.piece) FROM (
    SELECT file_id, min({'line_no': line_no, 'piece': piece}) AS m FROM kept GROUP BY file_id))
),
scores AS (
  SELECT query_id, file_id, round(sum(ln(1 + ((SELECT count(*) FROM docs) - df + 0.5) / (df + 0.5)) * 2.2 * cnt
    / (cnt + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM docs)))), 6) AS score
  FROM queries JOIN counts USING (word) JOIN df USING (word) JOIN docs USING (file_id) GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, file_id) AS BIGINT) AS rank, file_id, score
FROM scores QUALIFY rank <= 10
"""

UNFILTERED = _corpus_ctes(stop_list=None, min_len=1, drop_ints=False)

QUOTED_PASSAGES_SQL = UNFILTERED + """,
words AS (SELECT file_id, line_no, word, row_number() OVER (PARTITION BY file_id ORDER BY line_no, piece, pos) AS n FROM tokens),
runs AS (
  SELECT file_id, line_no, n, [word, lead(word, 1) OVER f, lead(word, 2) OVER f, lead(word, 3) OVER f] AS run
  FROM words WINDOW f AS (PARTITION BY file_id ORDER BY n) QUALIFY run[4] IS NOT NULL
),
shared AS (SELECT run FROM runs GROUP BY run HAVING count(DISTINCT file_id) > 1),
hits AS (SELECT *, n - row_number() OVER (PARTITION BY file_id ORDER BY n) AS part FROM runs JOIN shared USING (run)),
passages AS (
  SELECT file_id, part, min(n) AS start_word, arg_min(line_no, n) AS line_no, max(n) + 3 AS last_word FROM hits GROUP BY file_id, part
),
others AS (
  SELECT h.file_id, h.part, count(DISTINCT o.file_id) AS n_other_files
  FROM hits h JOIN hits o ON o.run = h.run AND o.file_id != h.file_id GROUP BY h.file_id, h.part
)
SELECT p.file_id, p.start_word, p.line_no, last_word - start_word + 1 AS n_words,
       (SELECT string_agg(word, ' ' ORDER BY n) FROM words w WHERE w.file_id = p.file_id AND n BETWEEN start_word AND last_word) AS passage,
       n_other_files
FROM passages p JOIN others o ON o.file_id = p.file_id AND o.part = p.part
"""

CONCORDANCE_SQL = CORPUS + """,
placed AS (
  SELECT file_id, file_name, line_no, piece, pos, word,
         coalesce(string_agg(word, ' ') OVER (f ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS before,
         coalesce(string_agg(word, ' ') OVER (f ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS after
  FROM tokens WINDOW f AS (PARTITION BY file_id ORDER BY line_no, piece, pos)
)
SELECT file_id, line_no, piece, pos, word, file_name, before, after FROM placed
SEMI JOIN kept USING (file_id, line_no, piece, pos)
"""

COLLOCATIONS_SQL = CORPUS + """,
pairs AS (
  SELECT a.word AS w1, b.word AS w2, CAST(count(*) AS DOUBLE) AS cnt
  FROM kept a JOIN kept b ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.piece = b.piece AND a.pos + 1 = b.pos GROUP BY ALL
),
tabled AS (
  SELECT *, sum(cnt) OVER () AS n, sum(cnt) OVER (PARTITION BY w1) AS r, sum(cnt) OVER (PARTITION BY w2) AS c FROM pairs
),
cells AS (
  SELECT w1, w2, cnt, unnest([
    {'o': cnt, 'e': r * c / n}, {'o': r - cnt, 'e': r * (n - c) / n}, {'o': c - cnt, 'e': (n - r) * c / n},
    {'o': n - r - c + cnt, 'e': (n - r) * (n - c) / n}]) AS cell
  FROM tabled WHERE cnt * n > r * c
),
scored AS (
  SELECT w1, w2, CAST(cnt AS BIGINT) AS cnt, round(2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END), 3) AS g2
  FROM cells GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY g2 DESC, w1, w2) AS BIGINT) AS rank, w1, w2, cnt, g2 FROM scored QUALIFY rank <= 100
"""

EARLIER_BATCHES = """(SELECT * FROM load_batches WHERE batch_id != (
  SELECT batch_id FROM load_batches WHERE lower(status) = 'committed' ORDER BY started_at DESC, batch_id DESC LIMIT 1))"""

REFRESH_CHANGED_REPORTS_SQL = f"""
WITH now_rows AS ({FILE_TOP_WORDS_SQL}),
was_rows AS ({_file_top(_corpus_ctes(min_len=1, drop_ints=False, batches=EARLIER_BATCHES))}),
now_reports AS (SELECT label, list((rank, word, cnt) ORDER BY rank) AS report, list(DISTINCT word) AS words FROM now_rows GROUP BY label),
was_reports AS (SELECT label, list((rank, word, cnt) ORDER BY rank) AS report, list(DISTINCT word) AS words FROM was_rows GROUP BY label)
SELECT coalesce(n.label, w.label) AS label,
       CASE WHEN w.label IS NULL THEN 'new' WHEN n.label IS NULL THEN 'removed' ELSE 'changed' END AS change,
       len(list_filter(coalesce(n.words, []), lambda x: NOT list_contains(coalesce(w.words, []), x))) AS n_entered,
       len(list_filter(coalesce(w.words, []), lambda x: NOT list_contains(coalesce(n.words, []), x))) AS n_left
FROM now_reports n FULL JOIN was_reports w ON n.label = w.label WHERE n.report IS DISTINCT FROM w.report
"""

INCOMPLETE_FILES_SQL = CORPUS + """,
stored AS (
  SELECT file_id, line_no, bool_or(coalesce(lower(status) = 'committed', false)) AS loaded, list(DISTINCT l.batch_id) AS ids
  FROM text_lines l LEFT JOIN load_batches b ON b.batch_id = l.batch_id GROUP BY file_id, line_no
),
totals AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT loaded) AS n_missing,
         list_sort(list_distinct(flatten(list(ids) FILTER (NOT loaded)))) AS batches FROM stored GROUP BY file_id
)
SELECT f.file_id, file_name, label, coalesce(n_lines, 0) AS n_lines, coalesce(n_missing, 0) AS n_missing, coalesce(batches, []) AS batches
FROM files f LEFT JOIN totals t ON t.file_id = f.file_id WHERE NOT hidden AND (n_lines IS NULL OR n_missing > 0)
"""
