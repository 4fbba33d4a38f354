"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over views named after the tables (``tweets``,
``incoming_tweets``, ``models``, ``model_terms``).  Tests run a job and its
reference query over the same Parquet files and compare the rows.  They are
plain restatements of the rules in the job docstrings, written without any
of the Spark-side strategies (range partitioning, MinHash, vector stages).
"""

from __future__ import annotations

WS = r"[ \t\n\r\f\x0B]"


def _tokens(text: str) -> str:
    """Lower-cased tokens split at each whitespace character, trailing empties dropped."""
    low = f"lower({text})"
    return (
        f"(CASE WHEN regexp_full_match({low}, '{WS}+') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace({low}, '{WS}+$', ''), '{WS}') END)"
    )


def _nonempty_tokens(text: str) -> str:
    return f"list_filter({_tokens(text)}, lambda x: x <> '')"


def _unit_hash(seed: str, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || coalesce(CAST({key} AS VARCHAR), 'null')), 1, 8))::BIGINT / 4294967296.0)"


_POST = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) (PDT|PST|UTC) (\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _post_time(date: str) -> str:
    """UTC wall-clock post time, null when the text does not parse."""
    month_ok = (
        f"list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], "
        f"regexp_extract({date}, '{_POST}', 1)) > 0"
    )
    local = (
        f"try_strptime(regexp_extract({date}, '{_POST}', 1) || ' ' || regexp_extract({date}, '{_POST}', 2) || ' ' || "
        f"regexp_extract({date}, '{_POST}', 7) || ' ' || regexp_extract({date}, '{_POST}', 3) || ':' || "
        f"regexp_extract({date}, '{_POST}', 4) || ':' || regexp_extract({date}, '{_POST}', 5), '%b %d %Y %H:%M:%S')"
    )
    return (
        f"(CASE WHEN regexp_full_match({date}, '{_POST}') AND {month_ok} THEN "
        f"(CASE WHEN regexp_extract({date}, '{_POST}', 6) = 'UTC' THEN {local} "
        f"ELSE timezone('UTC', timezone('America/Los_Angeles', {local})) END) "
        f"WHEN regexp_full_match({date}, '{_ISO}') THEN try_strptime({date}, '%Y-%m-%d %H:%M:%S') END)"
    )


CLEAN = "target IS NOT NULL AND ids IS NOT NULL AND \"user\" IS NOT NULL AND text IS NOT NULL"

CLEAN_POSTS = f"SELECT target, ids, \"user\", text FROM tweets WHERE {CLEAN}"

TOKENIZE = f"SELECT ids, text, {_tokens('text')} AS words FROM tweets WHERE text IS NOT NULL"

WEIGHTED_SPLIT = f"""
SELECT ids, target,
       CASE WHEN {_unit_hash('2000', 'ids')} < 0.95 THEN 'train'
            WHEN {_unit_hash('2000', 'ids')} < 0.975 THEN 'validation' ELSE 'test' END AS split
FROM tweets WHERE {CLEAN}
"""

CLASS_BALANCE = f"""
WITH s AS ({WEIGHTED_SPLIT}),
c AS (SELECT split, target, count(*) AS n_rows FROM s GROUP BY split, target)
SELECT split, target, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share FROM c
"""

STRATIFIED_SAMPLE = f"""
SELECT ids, target, "user", text FROM tweets
WHERE {CLEAN} AND {_unit_hash('sample', 'ids')} < (CASE target WHEN 0 THEN 0.10 WHEN 4 THEN 0.05 ELSE 0 END)
"""

PARSE_POST_TIME = f"SELECT ids, date, {_post_time('date')} AS post_time FROM tweets"

TRUNCATE_TO_MINUTE = f"""
SELECT ids, date_trunc('minute', {_post_time('date')}) AS post_minute,
       strftime(date_trunc('minute', {_post_time('date')}), '%d/%m/%y %H:%M') AS minute_text
FROM tweets
"""

POSTING_RATE_BY_MINUTE = f"""
WITH p AS (SELECT *, {_post_time('date')} AS t FROM tweets)
SELECT date_trunc('minute', t) AS minute, count(*) AS n_posts, count(DISTINCT "user") AS n_users,
       count(*) FILTER (WHERE target = 4) AS n_positive
FROM p WHERE t IS NOT NULL GROUP BY 1
"""

INDEX_LABELS = f"""
WITH c AS (SELECT target, count(*) AS n_rows FROM tweets WHERE {CLEAN} GROUP BY target)
SELECT target, n_rows, (row_number() OVER (ORDER BY n_rows DESC, CAST(target AS VARCHAR)) - 1)::DOUBLE AS label FROM c
"""

_TRAIN_ROWS = f"SELECT * FROM tweets WHERE {CLEAN} AND {_unit_hash('2000', 'ids')} < 0.95"

FIT_VOCABULARY = f"""
WITH t AS (SELECT unnest({_tokens('text')}) AS term FROM ({_TRAIN_ROWS})),
c AS (SELECT term, count(*) AS occurrences FROM t GROUP BY term)
SELECT (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::INTEGER AS term_index, term, occurrences
FROM c QUALIFY term_index < 65536
"""

FIT_IDF = f"""
WITH r AS ({_TRAIN_ROWS}),
v AS ({FIT_VOCABULARY}),
d AS (SELECT term, count(*) AS doc_freq FROM (SELECT DISTINCT rid, term FROM
        (SELECT row_number() OVER () AS rid, {_tokens('text')} AS w FROM r), unnest(w) AS u(term)) GROUP BY term),
m AS (SELECT count(*) AS m FROM r)
SELECT v.term, coalesce(d.doc_freq, 0) AS doc_freq,
       CASE WHEN coalesce(d.doc_freq, 0) >= 5 THEN ln((m.m + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) ELSE 0 END AS idf
FROM v LEFT JOIN d USING (term), m
"""

DUPLICATE_ROWS_REPORT = """
SELECT target, ids, date, flag, "user", text, count(*) AS n_copies FROM tweets
GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_IDS = """
WITH v AS (SELECT ids, target, date, flag, "user", text, count(*) AS n FROM tweets WHERE ids IS NOT NULL GROUP BY ALL)
SELECT ids, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, count(DISTINCT target) AS n_targets
FROM v GROUP BY ids HAVING count(*) >= 2
"""

DEDUPE_POSTS = """
SELECT target, ids, date, flag, "user", text FROM tweets WHERE ids IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ids ORDER BY
  -((target IS NOT NULL)::INT + (date IS NOT NULL)::INT + (flag IS NOT NULL)::INT + ("user" IS NOT NULL)::INT + (text IS NOT NULL)::INT),
  CASE WHEN target IN (0, 4) THEN 0 ELSE 1 END,
  text NULLS LAST, "user" NULLS LAST, date NULLS LAST, flag NULLS LAST, target NULLS LAST) = 1
"""

_NORM = r"trim(lower(regexp_replace({x}, '[ \t\n\r\f\x0B\xa0]+', ' ', 'g')))"

REPEATED_TEXTS = f"""
WITH n AS (SELECT *, {_NORM.format(x="regexp_replace(text, '^(RT|rt|Rt|rT) @[A-Za-z0-9_]+: ', '')")} AS norm
           FROM tweets WHERE text IS NOT NULL)
SELECT norm, count(*) AS n_rows, count(DISTINCT ids) AS n_ids, count(DISTINCT "user") AS n_users,
       count(DISTINCT target) AS n_targets
FROM n WHERE norm <> '' GROUP BY norm HAVING count(*) >= 2
"""

CONFLICTING_LABELS = f"""
WITH n AS (SELECT *, {_NORM.format(x='text')} AS norm FROM tweets WHERE target IN (0, 4) AND text IS NOT NULL)
SELECT norm, count(*) FILTER (WHERE target = 0) AS n_negative, count(*) FILTER (WHERE target = 4) AS n_positive,
       count(DISTINCT "user") AS n_users
FROM n WHERE norm <> '' GROUP BY norm
HAVING count(*) FILTER (WHERE target = 0) > 0 AND count(*) FILTER (WHERE target = 4) > 0
"""

TOP_USERS_BY_VOLUME = """
WITH u AS (SELECT "user", count(*) AS n_posts, count(*) FILTER (WHERE target IN (0, 4)) AS n_labelled,
                  count(*) FILTER (WHERE target = 4) AS pos
           FROM tweets WHERE "user" IS NOT NULL GROUP BY "user")
SELECT (row_number() OVER (ORDER BY n_posts DESC, "user"))::INTEGER AS rank, "user", n_posts, n_labelled,
       CASE WHEN n_labelled > 0 THEN pos / n_labelled END AS positive_share
FROM u QUALIFY rank <= 100
"""

_TRIM_USER = r"""lower(regexp_replace("user", '^[ \t\n\r\f\x0B\xa0]+|[ \t\n\r\f\x0B\xa0]+$', '', 'g'))"""

USER_SENTIMENT_PROFILE = f"""
SELECT {_TRIM_USER} AS "user", count(*) AS n_posts, count(*) FILTER (WHERE target = 0) AS n_negative,
       count(*) FILTER (WHERE target = 4) AS n_positive, min({_post_time('date')}) AS first_post,
       max({_post_time('date')}) AS last_post
FROM tweets WHERE "user" IS NOT NULL GROUP BY 1
"""

MENTION_COUNTS = f"""
WITH m AS (SELECT DISTINCT rid, author, target, lower(h) AS mentioned FROM
  (SELECT row_number() OVER () AS rid, {_TRIM_USER} AS author, target,
          regexp_extract_all(text, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2) AS hs
   FROM tweets WHERE "user" IS NOT NULL AND text IS NOT NULL), unnest(hs) AS u(h))
SELECT author, mentioned, count(*) AS n_posts, count(*) FILTER (WHERE target = 4) AS n_positive
FROM m GROUP BY author, mentioned
"""

USER_SESSIONS = f"""
WITH p AS (SELECT "user", target, {_post_time('date')} AS t FROM tweets WHERE "user" IS NOT NULL),
q AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM p WHERE t IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY t)),
s AS (SELECT *, sum(new) OVER (PARTITION BY "user" ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM q)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS n_posts,
       count(*) FILTER (WHERE target = 4) AS n_positive
FROM s GROUP BY "user", sid
"""

SENTIMENT_ROLLUP_DAY_HOUR = f"""
WITH p AS (SELECT target, {_post_time('date')} AS t FROM tweets WHERE target IN (0, 4))
SELECT CAST(t AS DATE) AS day, hour(t)::INTEGER AS hour, count(*) AS n_posts,
       count(*) FILTER (WHERE target = 4) AS n_positive,
       count(*) FILTER (WHERE target = 4) / count(*) AS positive_share
FROM p WHERE t IS NOT NULL GROUP BY ROLLUP (CAST(t AS DATE), hour(t))
"""

TOP_TERMS_BY_CLASS = f"""
WITH t AS (SELECT target, unnest({_nonempty_tokens('text')}) AS term FROM tweets WHERE {CLEAN} AND target IN (0, 4)),
c AS (SELECT target, term, count(*) AS occurrences FROM t GROUP BY ALL)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY occurrences DESC, term))::INTEGER AS rank, term, occurrences
FROM c QUALIFY rank <= 20
"""

TERM_CLASS_LOG_ODDS = f"""
WITH t AS (SELECT target, unnest({_nonempty_tokens('text')}) AS term FROM tweets WHERE {CLEAN} AND target IN (0, 4)),
c AS (SELECT term, count(*) FILTER (WHERE target = 0) AS n_neg, count(*) FILTER (WHERE target = 4) AS n_pos FROM t GROUP BY term),
k AS (SELECT sum(n_neg) AS n0, sum(n_pos) AS n4, count(*) AS v FROM c)
SELECT term, n_neg, n_pos, ln((n_pos + 1.0) / (k.n4 + k.v)) - ln((n_neg + 1.0) / (k.n0 + k.v)) AS log_odds
FROM c, k WHERE n_neg + n_pos >= 5
"""

_MODEL = """
m AS (SELECT * FROM models WHERE status = 'complete' ORDER BY created_at DESC, model_id DESC LIMIT 1),
mt AS (SELECT DISTINCT t.model_id, t.term_index, t.term, t.idf, t.coefficient FROM model_terms t JOIN m USING (model_id))
"""


def _scored(source: str, where: str) -> str:
    """CTE text scoring rows of ``source`` (with a row id ``rid``) under the latest complete model."""
    return f"""{_MODEL},
r AS (SELECT row_number() OVER () AS rid, * FROM {source} WHERE {where}),
tok AS (SELECT rid, unnest({_tokens('text')}) AS term FROM r),
contrib AS (SELECT rid, sum(mt.idf * mt.coefficient) AS s FROM tok JOIN mt USING (term) GROUP BY rid),
sc AS (SELECT r.*, (SELECT intercept FROM m) + coalesce(contrib.s, 0) AS margin FROM r LEFT JOIN contrib USING (rid)),
scored AS (SELECT *, 1 / (1 + exp(-margin)) AS probability,
                  CASE WHEN 1 / (1 + exp(-margin)) > (SELECT threshold FROM m) THEN 1.0 ELSE 0.0 END AS prediction,
                  (list_position((SELECT label_order FROM m), CAST(target AS VARCHAR)) - 1)::DOUBLE AS label
           FROM sc)"""


def _with_code(expr: str = "prediction") -> str:
    return f"CAST((SELECT label_order FROM m)[CAST({expr} AS INTEGER) + 1] AS INTEGER)"


PREDICT = f"""WITH {_scored('tweets', CLEAN)}
SELECT ids, target, margin, probability, prediction, {_with_code()} AS predicted_target FROM scored
"""

ACCURACY = f"""WITH {_scored('tweets', CLEAN)}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = prediction) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM scored WHERE label IS NOT NULL
"""

ROC_AUC = f"""WITH {_scored('tweets', CLEAN)},
s AS (SELECT margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM scored WHERE label IS NOT NULL GROUP BY margin),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c
"""

CONFUSION_MATRIX = f"""WITH {_scored('tweets', CLEAN)},
p AS (SELECT CAST(a AS INTEGER) AS target, CAST(b AS INTEGER) AS predicted_target
      FROM (SELECT unnest(label_order) AS a FROM m), (SELECT unnest(label_order) AS b FROM m)),
k AS (SELECT CAST(target AS INTEGER) AS target, {_with_code()} AS predicted_target, count(*) AS n_rows
      FROM scored WHERE label IS NOT NULL GROUP BY ALL)
SELECT p.target, p.predicted_target, coalesce(k.n_rows, 0) AS n_rows FROM p LEFT JOIN k USING (target, predicted_target)
"""

THRESHOLD_SWEEP = f"""WITH {_scored('tweets', CLEAN)},
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS threshold),
k AS (SELECT threshold,
        count(*) FILTER (WHERE probability > threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE probability > threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE NOT probability > threshold AND label = 0) AS tn,
        count(*) FILTER (WHERE NOT probability > threshold AND label = 1) AS fn
      FROM t, scored WHERE label IS NOT NULL GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM k
"""

CALIBRATION_TABLE = f"""WITH {_scored('tweets', CLEAN)}
SELECT least(floor(probability * 10), 9)::INTEGER AS bin, count(*) AS n_rows, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM scored WHERE label IS NOT NULL GROUP BY 1
"""

FILTER_CORRECT = f"""WITH {_scored('tweets', CLEAN)}
SELECT ids, target, label, prediction, margin FROM scored WHERE label = prediction
"""

TERM_COUNTS = f"""WITH {_MODEL},
r AS (SELECT row_number() OVER () AS rid, ids, text FROM tweets WHERE {CLEAN}),
tok AS (SELECT rid, ids, unnest({_tokens('text')}) AS term FROM r)
SELECT ids, mt.term_index, count(*) AS count FROM tok JOIN mt USING (term) GROUP BY rid, ids, mt.term_index
"""

TFIDF = f"""WITH {_MODEL},
r AS (SELECT row_number() OVER () AS rid, ids, text FROM tweets WHERE {CLEAN}),
tok AS (SELECT rid, ids, unnest({_tokens('text')}) AS term FROM r)
SELECT ids, mt.term_index, count(*) * any_value(mt.idf) AS weight FROM tok JOIN mt USING (term) GROUP BY rid, ids, mt.term_index
"""

SCORE_INCOMING = f"""WITH {_scored('incoming_tweets', CLEAN)}
SELECT target, ids, "user", text, label, margin, probability, prediction, {_with_code()} AS predicted_target FROM scored
"""

SCORE_UNLABELLED_INCOMING = f"""WITH {_scored('incoming_tweets', 'ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL')}
SELECT target, ids, "user", arrived_at, probability, {_with_code()} AS predicted_target FROM scored
"""

OOV_RATE_BY_DAY = f"""WITH {_MODEL},
r AS (SELECT row_number() OVER () AS rid, CAST(arrived_at AS DATE) AS day, {_tokens('text')} AS w
      FROM incoming_tweets WHERE text IS NOT NULL),
tok AS (SELECT rid, day, unnest(w) AS term FROM r),
k AS (SELECT day, count(*) AS n_tokens, count(*) FILTER (WHERE mt.term IS NULL) AS n_oov
      FROM tok LEFT JOIN mt USING (term) GROUP BY day),
n AS (SELECT day, count(*) AS n_rows FROM r GROUP BY day)
SELECT n.day, n.n_rows, coalesce(k.n_tokens, 0) AS n_tokens, coalesce(k.n_oov, 0) AS n_oov,
       CASE WHEN coalesce(k.n_tokens, 0) > 0 THEN k.n_oov / k.n_tokens END AS oov_share
FROM n LEFT JOIN k USING (day)
"""

TOP_WEIGHTED_TERMS = """
WITH c AS (SELECT * FROM models WHERE status = 'complete'),
w AS (SELECT DISTINCT t.model_id, t.term_index, t.term,
             t.coefficient * t.idf * CASE WHEN c.label_order[2] = '0' THEN -1 ELSE 1 END AS weight
      FROM model_terms t JOIN c USING (model_id)),
p AS (SELECT model_id, 'positive' AS side, (row_number() OVER (PARTITION BY model_id ORDER BY weight = 0, weight DESC, term))::INTEGER AS rank, term, weight FROM w),
n AS (SELECT model_id, 'negative' AS side, (row_number() OVER (PARTITION BY model_id ORDER BY weight = 0, weight ASC, term))::INTEGER AS rank, term, weight FROM w)
SELECT * FROM p WHERE rank <= 25 UNION ALL SELECT * FROM n WHERE rank <= 25
"""

MODEL_DIFF = """
WITH w AS (SELECT DISTINCT t.model_id, t.term_index, t.term,
                  t.coefficient * t.idf * CASE WHEN m.label_order[2] = '0' THEN -1 ELSE 1 END AS w
           FROM model_terms t JOIN models m USING (model_id)),
a AS (SELECT term, term_index AS old_index, w AS old_weight FROM w WHERE model_id = 101),
b AS (SELECT term, term_index AS new_index, w AS new_weight FROM w WHERE model_id = 102)
SELECT coalesce(a.term, b.term) AS term, old_index, new_index, old_weight, new_weight,
       CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       CASE WHEN old_index IS NOT NULL AND new_index IS NOT NULL THEN new_weight - old_weight END AS delta
FROM a FULL OUTER JOIN b ON a.term = b.term
"""


_WSX = r"[ \t\n\r\f\x0B\xa0]"

FEED_LATENCY_BY_DAY = f"""
WITH p AS (SELECT CAST(arrived_at AS DATE) AS day,
                  floor((epoch_us(arrived_at) - epoch_us({_post_time('date')})) / 1000000)::BIGINT AS delay
           FROM incoming_tweets WHERE {_post_time('date')} IS NOT NULL),
c AS (SELECT day, delay, count(*) AS c FROM p GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY day ORDER BY delay) AS cum, sum(c) OVER (PARTITION BY day) AS n FROM c)
SELECT day, any_value(n)::BIGINT AS n_rows, min(delay) FILTER (WHERE cum >= 0.5 * n) AS p50_delay,
       min(delay) FILTER (WHERE cum >= 0.99 * n) AS p99_delay, max(delay) AS max_delay,
       coalesce(sum(c) FILTER (WHERE delay > 3600), 0)::BIGINT AS n_over_1h
FROM w GROUP BY day
"""

CLEAN_TEXT = f"""
WITH d AS (SELECT ids, text, replace(replace(replace(replace(text, '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS t
           FROM tweets WHERE text IS NOT NULL),
u AS (SELECT ids, text, regexp_replace(t, '(^|{_WSX})https?://[^ \t\n\r\f\x0B\xa0]*', '\\1URL', 'g') AS t FROM d),
m AS (SELECT ids, text, regexp_replace(t, '@[A-Za-z0-9_]+', '@USER', 'g') AS t FROM u)
SELECT ids, text, lower(trim(regexp_replace(t, '{_WSX}+', ' ', 'g'), ' ')) AS clean_text FROM m
"""

HASHTAG_SENTIMENT = r"""
WITH h AS (SELECT DISTINCT rid, target, lower(tag) AS hashtag FROM
  (SELECT row_number() OVER () AS rid, target,
          regexp_extract_all(text, '(^|[^\p{L}\p{Nd}_])(#[\p{L}\p{Nd}_]+)', 2) AS tags
   FROM tweets WHERE target IN (0, 4) AND text IS NOT NULL), unnest(tags) AS u(tag))
SELECT hashtag, count(*) AS n_rows, count(*) FILTER (WHERE target = 4) AS n_positive,
       count(*) FILTER (WHERE target = 4) / count(*) AS positive_share
FROM h GROUP BY hashtag HAVING count(*) >= 3
"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(DISTINCT v) AS n_distinct, min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length,
       {"count(*) FILTER (WHERE regexp_full_match(v, '" + _WSX + "*'))" if c in ("date", "flag", "user", "text") else "0::BIGINT"} AS n_blank
FROM (SELECT CAST("{c}" AS VARCHAR) AS v FROM tweets)"""
    for c in ("target", "ids", "date", "flag", "user", "text")
)

QUARANTINE_INVALID_ROWS = f"""
SELECT target, ids, date, flag, "user", text,
  CASE WHEN ids IS NULL THEN 'null_ids'
       WHEN target IS NULL OR target NOT IN (0, 4) THEN 'bad_target'
       WHEN "user" IS NULL THEN 'null_user'
       WHEN text IS NULL THEN 'null_text'
       WHEN regexp_full_match(text, '{_WSX}*') THEN 'blank_text'
       WHEN {_post_time('date')} IS NULL THEN 'bad_date' END AS reason
FROM tweets
"""

TEXT_LENGTH_STATS = f"""
WITH r AS (SELECT target, length(text) AS len, len({_tokens('text')}) AS ntok FROM tweets WHERE text IS NOT NULL),
c AS (SELECT target, len, count(*) AS c FROM r GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY target ORDER BY len) AS cum, sum(c) OVER (PARTITION BY target) AS n FROM c),
q AS (SELECT target, min(len) FILTER (WHERE cum >= 0.5 * n) AS median_length,
             min(len) FILTER (WHERE cum >= 0.99 * n) AS p99_length FROM w GROUP BY target),
b AS (SELECT target, count(*) AS n_rows, avg(len) AS mean_length, min(len)::INTEGER AS min_length,
             max(len)::INTEGER AS max_length, avg(ntok) AS mean_tokens FROM r GROUP BY target)
SELECT b.target, n_rows, mean_length, min_length, median_length::INTEGER AS median_length,
       p99_length::INTEGER AS p99_length, max_length, mean_tokens
FROM b JOIN q ON b.target IS NOT DISTINCT FROM q.target
"""

SHUFFLE_ROWS = f"""
SELECT (row_number() OVER (ORDER BY {_unit_hash('shuffle', 'ids')}, ids NULLS FIRST, target NULLS FIRST, date NULLS FIRST,
        flag NULLS FIRST, "user" NULLS FIRST, text NULLS FIRST) - 1) AS position, target, ids, date, flag, "user", text
FROM tweets
"""

ROW_INDEX = """
SELECT (row_number() OVER (ORDER BY ids NULLS LAST, target NULLS FIRST, date NULLS FIRST, flag NULLS FIRST,
        "user" NULLS FIRST, text NULLS FIRST) - 1) AS row_index, ids, text
FROM tweets
"""

_TRIMMED = r"regexp_replace(text, '^[ \t\n\r\f\x0B\xa0]+|[ \t\n\r\f\x0B\xa0]+$', '', 'g')"

TRAIN_INCOMING_OVERLAP = f"""
WITH c AS (SELECT ids, {_TRIMMED} AS t FROM tweets),
inc AS (SELECT DISTINCT ids, text, {_TRIMMED} AS t FROM incoming_tweets),
bi AS (SELECT ids, count(*) AS n_id FROM c WHERE ids IS NOT NULL GROUP BY ids),
bt AS (SELECT t, count(*) AS n_text FROM c WHERE t IS NOT NULL AND t <> '' GROUP BY t),
bb AS (SELECT ids, t, count(*) AS n_both FROM c WHERE ids IS NOT NULL AND t IS NOT NULL AND t <> '' GROUP BY ALL),
j AS (SELECT inc.ids, inc.text, coalesce(n_id, 0) AS n_id, coalesce(n_text, 0) AS n_text, coalesce(n_both, 0) AS n_both
      FROM inc LEFT JOIN bi ON inc.ids = bi.ids LEFT JOIN bt ON inc.t = bt.t
      LEFT JOIN bb ON inc.ids = bb.ids AND inc.t = bb.t)
SELECT ids, text, CASE WHEN n_both > 0 THEN 'both' WHEN n_id > 0 THEN 'id' ELSE 'text' END AS match,
       (n_id + n_text - n_both)::BIGINT AS n_corpus_rows
FROM j WHERE n_id > 0 OR n_text > 0
"""

EXPLAIN_PREDICTION = f"""WITH {_MODEL},
p AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT ids, "user", text FROM incoming_tweets
      WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL)),
tok AS (SELECT rid, unnest({_tokens('text')}) AS term FROM p),
c AS (SELECT rid, term, count(*) * any_value(mt.idf) * any_value(mt.coefficient) AS contribution
      FROM tok JOIN mt USING (term) GROUP BY rid, term),
r AS (SELECT *, (row_number() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, term))::INTEGER AS rank FROM c)
SELECT p.ids, p."user", rank, term, contribution FROM r JOIN p USING (rid) WHERE rank <= 3
"""

_FIRST_POSTS = """(SELECT ids, "user", text, arrived_at, target FROM incoming_tweets
  WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ids, "user", text ORDER BY arrived_at, target NULLS FIRST) = 1)"""

SENTIMENT_BY_DAY = f"""WITH {_scored(_FIRST_POSTS, 'true')}
SELECT CAST(arrived_at AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE {_with_code()} = 4) AS n_predicted_positive,
       count(*) FILTER (WHERE {_with_code()} = 4) / count(*) AS predicted_positive_share,
       count(*) FILTER (WHERE target IN (0, 4)) AS n_labelled,
       CASE WHEN count(*) FILTER (WHERE target IN (0, 4)) > 0
            THEN count(*) FILTER (WHERE target = 4) / count(*) FILTER (WHERE target IN (0, 4)) END AS labelled_positive_share
FROM scored GROUP BY 1
"""

_FEEDBACK_ROWS = """(SELECT ids, text, target, min(arrived_at) AS arrived_at FROM incoming_tweets
  WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL
    AND list_position((SELECT label_order FROM models WHERE status = 'complete' ORDER BY created_at DESC, model_id DESC LIMIT 1),
                      CAST(target AS VARCHAR)) > 0
  GROUP BY ids, text, target)"""

FEEDBACK_ACCURACY_BY_DAY = f"""WITH {_scored(_FEEDBACK_ROWS, 'true')}
SELECT CAST(arrived_at AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM scored GROUP BY 1
"""

MODEL_AGREEMENT = f"""
WITH cm AS (SELECT * FROM models WHERE status = 'complete'),
mt AS (SELECT DISTINCT t.model_id, t.term_index, t.term, t.idf, t.coefficient FROM model_terms t JOIN cm USING (model_id)),
r AS (SELECT row_number() OVER () AS rid, text FROM incoming_tweets WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL),
tok AS (SELECT rid, unnest({_tokens('text')}) AS term FROM r),
s AS (SELECT rid, model_id, sum(idf * coefficient) AS s FROM tok JOIN mt USING (term) GROUP BY ALL),
g AS (SELECT r.rid, cm.model_id, cm.intercept + coalesce(s.s, 0) AS margin, cm.threshold, cm.label_order
      FROM r CROSS JOIN cm LEFT JOIN s ON s.rid = r.rid AND s.model_id = cm.model_id),
p AS (SELECT rid, model_id, label_order[CASE WHEN 1 / (1 + exp(-margin)) > threshold THEN 2 ELSE 1 END] AS code FROM g)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_rows, count(*) FILTER (WHERE a.code = b.code) AS n_agree,
       count(*) FILTER (WHERE a.code = b.code) / count(*) AS agreement
FROM p a JOIN p b ON a.rid = b.rid AND a.model_id < b.model_id GROUP BY ALL
"""

NGRAM_FEATURES = f"""
WITH r AS (SELECT row_number() OVER () AS rid, target, {_nonempty_tokens('text')} AS t FROM tweets WHERE {CLEAN}),
x AS (SELECT rid, target, unnest(t) AS tok, generate_subscripts(t, 1) AS pos FROM r),
b AS (SELECT x.rid, x.target, x.tok || ' ' || y.tok AS bigram FROM x JOIN x AS y ON x.rid = y.rid AND y.pos = x.pos + 1),
o AS (SELECT bigram, count(*) AS occurrences FROM b GROUP BY bigram),
d AS (SELECT bigram, count(*) AS doc_freq, count(*) FILTER (WHERE target = 4) AS n_positive
      FROM (SELECT DISTINCT rid, target, bigram FROM b) GROUP BY bigram)
SELECT bigram, occurrences, doc_freq, n_positive FROM d JOIN o USING (bigram) WHERE doc_freq >= 5
"""

UPSERT_CORPUS = """
WITH base AS (SELECT * FROM tweets WHERE ids IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ids
                ORDER BY text NULLS LAST, "user" NULLS LAST, date NULLS LAST, flag NULLS LAST, target NULLS LAST) = 1),
upd AS (SELECT target, ids, date, flag, "user", text FROM incoming_tweets WHERE ids IS NOT NULL AND target IN (0, 4)
        QUALIFY row_number() OVER (PARTITION BY ids ORDER BY arrived_at DESC, text DESC NULLS LAST, target DESC NULLS LAST,
                                   date DESC NULLS LAST, flag DESC NULLS LAST, "user" DESC NULLS LAST) = 1),
j AS (SELECT b.target AS bt, b.ids AS bi, b.date AS bd, b.flag AS bf, b."user" AS bu, b.text AS bx,
             u.target AS ut, u.ids AS ui, u.date AS ud, u.flag AS uf, u."user" AS uu, u.text AS ux
      FROM base b FULL OUTER JOIN upd u ON b.ids = u.ids),
k AS (SELECT *, ui IS NOT NULL AND (bi IS NULL OR bt IS DISTINCT FROM ut OR bu IS DISTINCT FROM uu OR bx IS DISTINCT FROM ux) AS take FROM j)
SELECT CASE WHEN take THEN ut ELSE bt END AS target, CASE WHEN take THEN ui ELSE bi END AS ids,
       CASE WHEN take THEN ud ELSE bd END AS date, CASE WHEN take THEN uf ELSE bf END AS flag,
       CASE WHEN take THEN uu ELSE bu END AS "user", CASE WHEN take THEN ux ELSE bx END AS text,
       CASE WHEN bi IS NULL THEN 'inserted' WHEN take THEN 'updated' ELSE 'corpus' END AS source
FROM k
"""

_LATEST_DELIVERY = """(SELECT * FROM incoming_tweets WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ids ORDER BY arrived_at DESC, text DESC, "user" DESC) = 1)"""

MERGE_PREDICTIONS = f"""WITH {_scored(_LATEST_DELIVERY, 'true')}
SELECT ids, "user", text, arrived_at, probability, {_with_code()} AS predicted_target FROM scored
"""

SCORE_INCOMING_STREAM = f"""WITH {_scored('incoming_tweets', CLEAN)}
SELECT ids, "user", text, arrived_at, margin, probability, prediction, {_with_code()} AS predicted_target FROM scored
"""

STREAM_DEDUPE_POSTS = """
SELECT target, ids, date, flag, "user", text, arrived_at FROM incoming_tweets WHERE ids IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ids ORDER BY arrived_at, text NULLS LAST, target NULLS FIRST,
                           date NULLS FIRST, flag NULLS FIRST, "user" NULLS FIRST) = 1
"""

STREAM_USER_ACTIVITY = f"""
SELECT {_TRIM_USER} AS "user", count(*) AS n_posts, count(*) FILTER (WHERE target IN (0, 4)) AS n_labelled,
       count(*) FILTER (WHERE target = 4) AS n_positive, max(arrived_at) AS last_arrived_at
FROM incoming_tweets WHERE "user" IS NOT NULL GROUP BY 1
"""

_MARKED = f"""
ev AS (SELECT *, {_post_time('date')} AS post_time FROM incoming_tweets
       WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL AND {_post_time('date')} IS NOT NULL),
marked AS (SELECT *, max(CASE WHEN post_time <= arrived_at THEN post_time END) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING
                AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 1 HOUR AS watermark FROM ev)"""

STREAM_LATE_ROWS = f"""WITH {_MARKED}
SELECT ids, "user", post_time, arrived_at, floor((epoch_us(watermark) - epoch_us(post_time)) / 1000000)::BIGINT AS lateness
FROM marked WHERE post_time < watermark
"""

STREAM_SENTIMENT_WINDOWS = f"""WITH {_MARKED},
k AS (SELECT * EXCLUDE (watermark) FROM marked WHERE watermark IS NULL OR post_time >= watermark),
{_scored('k', 'true')}
SELECT date_trunc('hour', post_time) AS window_start, count(*) AS n_posts,
       count(*) FILTER (WHERE {_with_code()} = 4) AS n_predicted_positive
FROM scored GROUP BY 1
"""

MODEL_DRIFT_BY_DAY = f"""
WITH cm AS (SELECT * FROM models WHERE status = 'complete' ORDER BY created_at DESC, model_id DESC LIMIT 2),
ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, model_id DESC) AS k FROM cm),
mt AS (SELECT DISTINCT t.model_id, t.term_index, t.term, t.idf, t.coefficient FROM model_terms t JOIN ranked USING (model_id)),
r AS (SELECT row_number() OVER () AS rid, CAST(arrived_at AS DATE) AS day, text, {_tokens('text')} AS w
      FROM incoming_tweets WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL),
tok AS (SELECT rid, unnest(w) AS term FROM r),
s AS (SELECT rid, model_id, sum(idf * coefficient) AS s, count(*) AS n_in FROM tok JOIN mt USING (term) GROUP BY ALL),
g AS (SELECT r.rid, r.day, len(r.w) AS n_tok, ranked.k, ranked.label_order, ranked.threshold,
             1 / (1 + exp(-(ranked.intercept + coalesce(s.s, 0)))) AS p, coalesce(s.n_in, 0) AS n_in
      FROM r CROSS JOIN ranked LEFT JOIN s ON s.rid = r.rid AND s.model_id = ranked.model_id),
c AS (SELECT *, label_order[CASE WHEN p > threshold THEN 2 ELSE 1 END] AS code FROM g),
a AS (SELECT x.rid, x.day, x.n_tok, x.n_in, x.p, CASE WHEN y.rid IS NULL THEN NULL ELSE (x.code = y.code)::INT END AS agree
      FROM c x LEFT JOIN c y ON x.rid = y.rid AND y.k = 2 WHERE x.k = 1)
SELECT day, count(*) AS n_rows, avg(agree) AS agreement, avg(p) AS mean_probability,
       CASE WHEN sum(n_tok) > 0 THEN (sum(n_tok) - sum(n_in)) / sum(n_tok) END AS oov_share
FROM a GROUP BY day
"""

HEAVY_HITTER_TERMS = f"""
WITH t AS (SELECT unnest({_nonempty_tokens('text')}) AS term FROM tweets WHERE text IS NOT NULL),
c AS (SELECT term, count(*) AS approx_count FROM t GROUP BY term)
SELECT term, approx_count FROM c WHERE approx_count > 0.001 * (SELECT sum(approx_count) FROM c)
"""

LABEL_NOISE_BY_USER = f"""WITH {_scored('tweets', CLEAN)},
u AS (SELECT {_TRIM_USER} AS "user", count(*) AS n_labelled, count(*) FILTER (WHERE prediction <> label) AS n_disagree
      FROM scored WHERE label IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_disagree DESC, "user"))::INTEGER AS rank, "user", n_labelled, n_disagree,
       n_disagree / n_labelled AS disagree_share
FROM u QUALIFY rank <= 100
"""

LEAK_FREE_SPLIT = f"""
WITH RECURSIVE r AS (SELECT ids, text, {_NORM.format(x="regexp_replace(text, '^[Rr][Tt] @[A-Za-z0-9_]+: ', '')")} AS norm FROM tweets WHERE {CLEAN}),
p AS (SELECT DISTINCT ids, norm FROM r WHERE norm <> ''),
link AS (SELECT DISTINCT x.ids AS a, y.ids AS b FROM p x JOIN p y USING (norm)),
reach AS (SELECT DISTINCT ids AS a, ids AS b FROM r UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
g AS (SELECT a AS ids, min(b) AS group_id FROM reach GROUP BY a)
SELECT ids, text, group_id,
       CASE WHEN {_unit_hash('2000', 'group_id')} < 0.95 THEN 'train'
            WHEN {_unit_hash('2000', 'group_id')} < 0.975 THEN 'validation' ELSE 'test' END AS split
FROM r JOIN g USING (ids)
"""

TRENDING_TERMS = f"""
WITH p AS (SELECT ids, text, CAST(min(arrived_at) AS DATE) AS day FROM incoming_tweets
           WHERE ids IS NOT NULL AND text IS NOT NULL GROUP BY ids, text),
d AS (SELECT day, count(*) AS n FROM p GROUP BY day),
w AS (SELECT a.day, a.n, sum(b.n) AS m FROM d a JOIN d b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
t AS (SELECT day, term, count(*) AS n FROM (SELECT day, unnest(list_distinct({_nonempty_tokens('text')})) AS term FROM p) GROUP BY ALL),
u AS (SELECT a.day, a.term, a.n, coalesce(sum(b.n), 0) AS m FROM t a LEFT JOIN t b
      ON a.term = b.term AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL)
SELECT u.day, (row_number() OVER (PARTITION BY u.day ORDER BY u.n * w.m - u.m * w.n DESC, term))::INTEGER AS rank, term,
       u.n AS n_posts, u.n / w.n AS share, u.m / w.m AS usual_share
FROM u JOIN w USING (day) WHERE u.n * w.m > u.m * w.n QUALIFY rank <= 20
"""

_FIRST_DELIVERY = """(SELECT ids, "user", text, arrived_at, 0 AS target FROM incoming_tweets
  WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ids ORDER BY arrived_at, text, "user") = 1)"""


def _refresh_day(time: str) -> str:
    """The Berlin day of the first 01:00 there after a UTC wall-clock time."""
    return f"(CAST(timezone('Europe/Berlin', timezone('UTC', {time})) - INTERVAL 1 HOUR AS DATE) + 1)"


DAILY_REFRESH = f"""WITH {_scored(_FIRST_DELIVERY, 'true')},
n AS (SELECT {_refresh_day('arrived_at')} AS day, count(*) AS n, count(*) FILTER (WHERE {_with_code()} = 4) AS pos, max(arrived_at) AS top
      FROM scored GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min({_refresh_day('arrived_at')}), max({_refresh_day('arrived_at')}), INTERVAL 1 DAY)) AS DATE) AS day
      FROM incoming_tweets)
SELECT timezone('UTC', timezone('Europe/Berlin', day + INTERVAL 1 HOUR)) AS refresh_at, coalesce(n, 0) AS n_new,
       coalesce(pos, 0) AS n_new_positive, coalesce(sum(n) OVER w, 0)::BIGINT AS n_published, max(top) OVER w AS newest_arrival
FROM d LEFT JOIN n USING (day) WINDOW w AS (ORDER BY day ROWS UNBOUNDED PRECEDING)
"""

PROMOTE_MODEL = f"""
WITH cm AS (SELECT * FROM models WHERE status = 'complete'),
mt AS (SELECT DISTINCT t.model_id, t.term_index, t.term, t.idf, t.coefficient FROM model_terms t JOIN cm USING (model_id)),
r AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT ids, text, target FROM incoming_tweets
      WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL AND target IN (0, 4))),
s AS (SELECT rid, model_id, sum(idf * coefficient) AS s FROM (SELECT rid, unnest({_tokens('text')}) AS term FROM r) JOIN mt USING (term) GROUP BY ALL),
g AS (SELECT r.rid, target, cm.*, cm.intercept + coalesce(s.s, 0) AS margin
      FROM r CROSS JOIN cm LEFT JOIN s ON s.rid = r.rid AND s.model_id = cm.model_id),
p AS (SELECT model_id, target, round(CASE WHEN label_order[2] = '0' THEN -margin ELSE margin END, 9) AS score,
             label_order[CASE WHEN 1 / (1 + exp(-margin)) > threshold THEN 2 ELSE 1 END] = CAST(target AS VARCHAR) AS good FROM g),
h AS (SELECT model_id, score, count(*) FILTER (WHERE target = 4) AS pos, count(*) FILTER (WHERE target = 0) AS neg FROM p GROUP BY ALL),
b AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score) - neg AS below FROM h),
a AS (SELECT model_id, sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) AS roc_auc FROM b GROUP BY model_id),
c AS (SELECT model_id, count(*) AS n_rows, count(*) FILTER (WHERE good) AS n_correct FROM p GROUP BY model_id)
SELECT model_id, n_rows, n_correct, n_correct / n_rows AS accuracy, roc_auc,
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, created_at DESC, model_id DESC) = 1 AS chosen
FROM c JOIN a USING (model_id) JOIN cm USING (model_id)
"""

LABEL_NOISE_BY_TEXT = f"""WITH {_scored('tweets', CLEAN + ' AND target IN (0, 4)')},
n AS (SELECT {_NORM.format(x='text')} AS norm, target, {_with_code()} <> target AS wrong FROM scored)
SELECT norm, count(*) FILTER (WHERE target = 0) AS n_negative, count(*) FILTER (WHERE target = 4) AS n_positive,
       count(*) FILTER (WHERE target = 0 AND wrong) AS n_negative_contradicted,
       count(*) FILTER (WHERE target = 4 AND wrong) AS n_positive_contradicted
FROM n WHERE norm <> '' GROUP BY norm HAVING count(*) >= 2 AND count(*) FILTER (WHERE wrong) > 0
"""

_UNLABELLED = f"""(SELECT text, min(ids) AS ids, 0 AS target FROM incoming_tweets
  WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL AND NOT regexp_full_match(text, '{_WSX}*')
    AND ids NOT IN (SELECT ids FROM tweets WHERE ids IS NOT NULL AND target IS NOT NULL
                    UNION ALL SELECT ids FROM incoming_tweets WHERE ids IS NOT NULL AND target IS NOT NULL)
  GROUP BY text)"""

LABELLING_QUEUE = f"""WITH {_scored(_UNLABELLED, 'true')}
SELECT (row_number() OVER (ORDER BY round(abs(probability - (SELECT threshold FROM m)), 9), ids, text))::INTEGER AS rank, ids, text, probability
FROM scored QUALIFY rank <= 1000
"""

EXPLAIN_SENTIMENT_CHANGE = f"""WITH {_MODEL},
p AS (SELECT ids, text, CAST(min(arrived_at) AS DATE) AS day FROM incoming_tweets
      WHERE ids IS NOT NULL AND "user" IS NOT NULL AND text IS NOT NULL GROUP BY ids, text),
d AS (SELECT day, count(*) AS n, lag(day) OVER (ORDER BY day) AS before FROM p GROUP BY day),
t AS (SELECT day, term, sum(idf * coefficient * CASE WHEN (SELECT label_order[2] FROM m) = '0' THEN -1 ELSE 1 END) AS part
      FROM (SELECT day, unnest({_tokens('text')}) AS term FROM p) JOIN mt USING (term) GROUP BY ALL),
s AS (SELECT day, term, part / n AS mean FROM t JOIN d USING (day)),
e AS (SELECT d.day, term, sum(CASE WHEN s.day = d.day THEN mean ELSE -mean END) AS effect
      FROM d JOIN s ON s.day IN (d.day, d.before) WHERE d.before IS NOT NULL GROUP BY ALL),
c AS (SELECT day, sum(effect) AS score_change FROM e GROUP BY day)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY round(abs(effect), 9) DESC, term))::INTEGER AS rank, term, effect, score_change
FROM e JOIN c USING (day) WHERE round(abs(effect), 9) > 0 QUALIFY rank <= 10
"""

ALL = {
    "label_noise_by_text": LABEL_NOISE_BY_TEXT,
    "labelling_queue": LABELLING_QUEUE,
    "explain_sentiment_change": EXPLAIN_SENTIMENT_CHANGE,
    "daily_refresh": DAILY_REFRESH,
    "promote_model": PROMOTE_MODEL,
    "leak_free_split": LEAK_FREE_SPLIT,
    "trending_terms": TRENDING_TERMS,
    "clean_posts": CLEAN_POSTS,
    "tokenize": TOKENIZE,
    "weighted_split": WEIGHTED_SPLIT,
    "class_balance": CLASS_BALANCE,
    "stratified_sample": STRATIFIED_SAMPLE,
    "parse_post_time": PARSE_POST_TIME,
    "truncate_to_minute": TRUNCATE_TO_MINUTE,
    "posting_rate_by_minute": POSTING_RATE_BY_MINUTE,
    "index_labels": INDEX_LABELS,
    "fit_vocabulary": FIT_VOCABULARY,
    "fit_idf": FIT_IDF,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
    "conflicting_ids": CONFLICTING_IDS,
    "dedupe_posts": DEDUPE_POSTS,
    "repeated_texts": REPEATED_TEXTS,
    "conflicting_labels": CONFLICTING_LABELS,
    "top_users_by_volume": TOP_USERS_BY_VOLUME,
    "user_sentiment_profile": USER_SENTIMENT_PROFILE,
    "mention_counts": MENTION_COUNTS,
    "user_sessions": USER_SESSIONS,
    "sentiment_rollup_day_hour": SENTIMENT_ROLLUP_DAY_HOUR,
    "feed_latency_by_day": FEED_LATENCY_BY_DAY,
    "top_terms_by_class": TOP_TERMS_BY_CLASS,
    "term_class_log_odds": TERM_CLASS_LOG_ODDS,
    "predict": PREDICT,
    "accuracy": ACCURACY,
    "roc_auc": ROC_AUC,
    "confusion_matrix": CONFUSION_MATRIX,
    "threshold_sweep": THRESHOLD_SWEEP,
    "calibration_table": CALIBRATION_TABLE,
    "filter_correct": FILTER_CORRECT,
    "term_counts": TERM_COUNTS,
    "tfidf": TFIDF,
    "score_incoming": SCORE_INCOMING,
    "score_unlabelled_incoming": SCORE_UNLABELLED_INCOMING,
    "oov_rate_by_day": OOV_RATE_BY_DAY,
    "top_weighted_terms": TOP_WEIGHTED_TERMS,
    "model_diff": MODEL_DIFF,
    "clean_text": CLEAN_TEXT,
    "hashtag_sentiment": HASHTAG_SENTIMENT,
    "profile_columns": PROFILE_COLUMNS,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS,
    "text_length_stats": TEXT_LENGTH_STATS,
    "shuffle_rows": SHUFFLE_ROWS,
    "row_index": ROW_INDEX,
    "train_incoming_overlap": TRAIN_INCOMING_OVERLAP,
    "explain_prediction": EXPLAIN_PREDICTION,
    "sentiment_by_day": SENTIMENT_BY_DAY,
    "feedback_accuracy_by_day": FEEDBACK_ACCURACY_BY_DAY,
    "model_agreement": MODEL_AGREEMENT,
    "ngram_features": NGRAM_FEATURES,
    "upsert_corpus": UPSERT_CORPUS,
    "merge_predictions": MERGE_PREDICTIONS,
    "score_incoming_stream": SCORE_INCOMING_STREAM,
    "stream_dedupe_posts": STREAM_DEDUPE_POSTS,
    "stream_user_activity": STREAM_USER_ACTIVITY,
    "stream_late_rows": STREAM_LATE_ROWS,
    "stream_sentiment_windows": STREAM_SENTIMENT_WINDOWS,
    "model_drift_by_day": MODEL_DRIFT_BY_DAY,
    "heavy_hitter_terms": HEAVY_HITTER_TERMS,
    "label_noise_by_user": LABEL_NOISE_BY_USER,
}
