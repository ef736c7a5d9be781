"""Prose reports over ``book_lines``: word frequencies, bigrams, an inverted index and
per-chapter counts.

Words are made per line (see :mod:`kestrel.functions.text`): a white-space-only line has
no token, otherwise trailing white space is dropped and the line split at runs of white
space; each token is lower-cased and stripped of everything but ASCII letters, digits and
'_'. Frequent words such as 'the' are hot keys; every count is a partially aggregated
``groupBy``, so each task sends one row per word it saw, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import WHITESPACE_CLASS, line_tokens, nonempty_word_tokens, normalize_word
from kestrel.operators.materialize import materialize
from kestrel.operators.ordering import running_count
from kestrel.operators.relational import count_by_key, ordered, top_k
from kestrel.sources.tables import read_table

# A chapter heading, once surrounding white space is removed.
HEADING_PATTERN = r"^CHAPTER [0-9]+\z"


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence: ``(word)``, empty words included.

    Tokens are exploded first and normalised row by row, which keeps the normalisation in
    generated code (a lambda over the token array would be interpreted)."""
    tokens = lines.select(F.explode(line_tokens(F.col(line_col))).alias("_t"))
    return tokens.select(normalize_word(F.col("_t")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct word, the empty word included."""
    return count_by_key(words(lines), "word")


def word_frequency(lines: DataFrame) -> DataFrame:
    """Word counts from rarest to most frequent, ties by word."""
    return ordered(word_counts(lines), "n", "word")


def total_word_count(lines: DataFrame) -> DataFrame:
    """One row: the number of tokens over all lines, empty tokens included."""
    sizes = lines.select(F.coalesce(F.size(line_tokens(F.col("line"))), F.lit(0)).alias("_k"))
    return sizes.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("total"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by word, ranked."""
    counts = word_counts(lines).where(F.col("word") != "")
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()]).orderBy("rank")


def distinct_words_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct words (HyperLogLog++), the empty word included."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).alias("words"))


def bigram_frequency(lines: DataFrame) -> DataFrame:
    """Counts of adjacent non-empty word pairs within a line."""
    words = lines.select(nonempty_word_tokens(F.col("line")).alias("_w"))
    w = F.col("_w")
    # Every word but the last, with its 0-based position; its successor is the next element.
    firsts = words.select(w, F.posexplode(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0)))).alias("_i", "first"))
    exploded = firsts.select("first", F.element_at(w, F.col("_i") + 2).alias("second"))
    return count_by_key(exploded, ["first", "second"])


def word_line_postings(lines: DataFrame) -> DataFrame:
    """``(word, line_id)`` for each distinct non-empty word of each line: the inverted
    index in its distributed, unbounded-safe form."""
    return lines.select("line_id", F.explode(F.array_distinct(nonempty_word_tokens(F.col("line")))).alias("word"))


def word_line_index(lines: DataFrame) -> DataFrame:
    """Per non-empty word: the ascending distinct line ids holding it and their number.

    The list of a word is assembled by ``collect_list`` with partial aggregation; a word's
    list is as long as its number of lines, so very frequent words give long rows."""
    postings = word_line_postings(lines)
    grouped = postings.groupBy("word").agg(F.sort_array(F.collect_list("line_id")).alias("line_ids"))
    return grouped.select("word", F.size("line_ids").cast("bigint").alias("n_lines"), "line_ids")


def _with_chapters(lines: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of every line with ``chapter``, the number of heading lines at or before it in
    ``line_id`` order, and ``_heading``, the trimmed text of heading lines.

    The running count goes range by range (no single-partition window). The result is written once, for
    readers that use it more than once."""
    trimmed = F.regexp_replace(F.col("line"), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")
    tagged = lines.select("line_id", F.when(trimmed.rlike(HEADING_PATTERN), trimmed).alias("_heading"), *columns)
    numbered, _ = materialize(running_count(tagged, "line_id", F.col("_heading").isNotNull(), "chapter"), "chapter-lines")
    return numbered


def chapter_word_counts(lines: DataFrame) -> DataFrame:
    """Per chapter: heading, lines other than the heading and their tokens."""
    # Numbers per line, and text only on heading lines.
    numbered = _with_chapters(lines, F.coalesce(F.size(line_tokens(F.col("line"))), F.lit(0)).alias("_tokens"))
    body = F.col("_heading").isNull()
    # Numeric totals only (a hash aggregate); each chapter's heading text comes from its
    # one heading row instead of a string aggregate over every line.
    totals = numbered.groupBy("chapter").agg(
        F.count(F.when(body, F.lit(1))).alias("n_lines"),
        F.coalesce(F.sum(F.when(body, F.col("_tokens"))), F.lit(0)).cast("bigint").alias("n_words"),
    )
    headings = numbered.where(~body).select("chapter", F.col("_heading").alias("heading"))
    return totals.join(headings, "chapter", "left").select("chapter", "heading", "n_lines", "n_words")


def chapter_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(chapter, rank, word, n, score)``: the ``k`` words that set each chapter most apart.

    A word scores its occurrences in the chapter times the logarithm of the chapters with words over the
    chapters that hold it, rounded to six decimals; words of every chapter score 0 and are left out. Chapter
    0 is what precedes the first heading, and headings give no words."""
    numbered = _with_chapters(lines, "line").where(F.col("_heading").isNull())
    words = numbered.select("chapter", F.explode(nonempty_word_tokens(F.col("line"))).alias("word"))
    counts, _ = materialize(count_by_key(words, ["chapter", "word"]), "chapter-words")
    chapters = counts.agg(F.count_distinct("chapter")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_held"))
    score = F.round(F.col("n") * F.log(F.lit(float(chapters)) / F.col("_held")), 6)
    scored = counts.join(spread, "word").withColumn("score", score).where(F.col("score") > 0)
    best = Window.partitionBy("chapter").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("chapter", "rank", "word", "n", "score")


def _lines(spark, base, cols=("line",)):
    return read_table(spark, base, "book_lines", list(cols))


def run_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_frequency(_lines(spark, base_dir))


def run_total_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_word_count(_lines(spark, base_dir))


def run_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(_lines(spark, base_dir))


def run_distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_words_approx(_lines(spark, base_dir))


def run_bigram_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return bigram_frequency(_lines(spark, base_dir))


def run_word_line_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_line_index(_lines(spark, base_dir, ["line_id", "line"]))


def run_word_line_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_line_postings(_lines(spark, base_dir, ["line_id", "line"]))


def run_chapter_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return chapter_keywords(_lines(spark, base_dir, ["line_id", "line"]))


def run_chapter_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return chapter_word_counts(_lines(spark, base_dir, ["line_id", "line"]))


_WS = r"[ \t\n\x0B\f\r]"
_TOKENS_SQL = (
    f"CASE WHEN line = '' THEN [''] WHEN regexp_full_match(line, '{_WS}+') THEN []::VARCHAR[] "
    f"ELSE string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') END"
)
_NORM_SQL = "regexp_replace(lower(tok), '[^a-zA-Z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g')"
_WORDS_CTE = f"""
words AS (
  SELECT line_id, pos, {_NORM_SQL} AS word FROM (
    SELECT line_id, UNNEST(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT line_id, {_TOKENS_SQL} AS toks FROM book_lines)))
"""

WORD_FREQUENCY_SQL = f"""
WITH {_WORDS_CTE}
SELECT word, COUNT(*)::BIGINT AS n FROM words GROUP BY word ORDER BY n, word
"""

TOTAL_WORD_COUNT_SQL = f"""
SELECT COALESCE(SUM(len({_TOKENS_SQL})), 0)::BIGINT AS total FROM book_lines
"""

TOP_WORDS_SQL = f"""
WITH {_WORDS_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, word) AS INTEGER) AS rank, word, COUNT(*)::BIGINT AS n
FROM words WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 20
"""

BIGRAM_FREQUENCY_SQL = f"""
WITH {_WORDS_CTE},
kept AS (SELECT line_id, word, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY pos) AS k FROM words WHERE word <> '')
SELECT a.word AS first, b.word AS second, COUNT(*)::BIGINT AS n
FROM kept a JOIN kept b ON a.line_id = b.line_id AND b.k = a.k + 1
GROUP BY ALL
"""

WORD_LINE_INDEX_SQL = f"""
WITH {_WORDS_CTE}
SELECT word, COUNT(DISTINCT line_id)::BIGINT AS n_lines, list_sort(list(DISTINCT line_id)) AS line_ids
FROM words WHERE word <> '' GROUP BY word
"""

CHAPTER_WORD_COUNTS_SQL = f"""
WITH t AS (
  SELECT line_id, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS trimmed, len({_TOKENS_SQL}) AS k FROM book_lines),
h AS (SELECT *, regexp_full_match(trimmed, 'CHAPTER [0-9]+') AS is_heading FROM t),
c AS (SELECT *, SUM(CASE WHEN is_heading THEN 1 ELSE 0 END) OVER (ORDER BY line_id) AS chapter FROM h)
SELECT chapter::BIGINT AS chapter, MAX(CASE WHEN is_heading THEN trimmed END) AS heading,
       COUNT(*) FILTER (WHERE NOT is_heading)::BIGINT AS n_lines,
       COALESCE(SUM(k) FILTER (WHERE NOT is_heading), 0)::BIGINT AS n_words
FROM c GROUP BY chapter
"""

WORD_LINE_POSTINGS_SQL = f"""
WITH {_WORDS_CTE}
SELECT DISTINCT line_id, word FROM words WHERE word <> ''
"""

CHAPTER_KEYWORDS_SQL = f"""
WITH {_WORDS_CTE},
h AS (SELECT line_id, regexp_full_match(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), 'CHAPTER [0-9]+') AS is_heading FROM book_lines),
c AS (SELECT *, SUM(CASE WHEN is_heading THEN 1 ELSE 0 END) OVER (ORDER BY line_id)::BIGINT AS chapter FROM h),
n AS (SELECT chapter, word, COUNT(*)::BIGINT AS n FROM words JOIN c USING (line_id) WHERE word <> '' AND NOT is_heading GROUP BY ALL),
s AS (SELECT *, ROUND(n * LN((SELECT COUNT(DISTINCT chapter) FROM n)::DOUBLE / COUNT(*) OVER (PARTITION BY word)), 6) AS score FROM n)
SELECT chapter, CAST(ROW_NUMBER() OVER (PARTITION BY chapter ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
