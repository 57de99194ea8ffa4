"""Product reviews: cleaning, tokens, lemmas, stems, word statistics, vectors and sentiment.

Rows that share a review_id are copies, so per-review work (tokens, lemmas,
stems, sequences) is computed once per distinct review_id and joined back
where every row is wanted.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import text as TX
from ..session import scratch_path
from ..sources.catalog import keep_table
from ..sources.delimited import through_text
from ..sources.json_lines import Field, read_json_lines
from ..sources.tables import read_table

SENTIMENT_AT = 4.0
SAMPLE_PER_RATING = 1000
SEED = 42


#: Fields of a crawled review, and the columns that they become.
CRAWL_FIELDS = [
    Field("reviewerID", "reviewer_code", "string"), Field("productID", "product_code", "string"), Field("reviewerName", "reviewer_name", "string"),
    Field("helpful", "helpful", "array<int>"), Field("reviewText", "review_text", "string"), Field("overall", "overall", "double"),
    Field("summary", "summary", "string"), Field("unixReviewTime", "unix_review_time", "bigint"), Field("reviewTime", "review_time", "string")]


def load_crawl(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Typed reviews of all sound lines of crawled JSON-lines files; the others are saved with a reason under ``quarantine``."""
    rows, unfit = read_json_lines(spark, path, CRAWL_FIELDS)
    unfit.write.parquet(quarantine or scratch_path(spark, "review-crawl-quarantine"))
    return rows


def crawl_word_families(crawled: DataFrame) -> DataFrame:
    """Word families of crawled reviews (review_text): stop words stay in, repeated reviews count again."""
    return TX.word_families(crawled.select(X.split_tokens(X.clean_review(F.col("review_text"))).alias("tokens")), "tokens")


def default_stopwords() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def is_training(col: str = "review_id"):
    """Stand-in split used by the vectoriser queries: ids not divisible by 5 train."""
    return F.pmod(F.col(col), F.lit(5)) != 0


# ---------------------------------------------------------------- cleaning and tokens

def normalize_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review text without markup or links, lower-case ASCII letters and digits only."""
    return reviews(spark, folder).select("review_id", X.clean_review(F.col("review_text")).alias("clean_text"))


_PLAIN_SQL = ("regexp_replace("
              "replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(review_text, "
              "'<(script|style)[^>]*>.*?</(script|style)\\s*>', '', 'gsi'), '<[^>]*>', '', 'gs'), "
              "'&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&'), '&amp', '&'), "
              "'(https?|ftp|ssh)://\\S*', '', 'g')")
_CLEAN_SQL = f"trim(regexp_replace(regexp_replace(lower({_PLAIN_SQL}), '[^a-z0-9]', ' ', 'g'), ' +', ' ', 'g'))"
NORMALIZE_REVIEW_TEXT_SQL = f"SELECT review_id, {_CLEAN_SQL} AS clean_text FROM product_reviews"


def review_text_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Three further forms of review text: letters only, punctuation deleted but for hyphens, and all punctuation deleted."""
    plain = reviews(spark, folder).select("review_id", X.plain_review(F.col("review_text")).alias("text"))
    return plain.select("review_id", X.letters_only(F.col("text")).alias("letters"), X.hyphenated(F.col("text")).alias("hyphenated"),
                        X.joined(F.col("text")).alias("joined"))


_SPACE_SQL = r"\x09-\x0D\x{85}\p{Z}"  # Unicode's white space


def _kept_sql(dropped: str, by: str) -> str:
    return f"lower(trim(regexp_replace(regexp_replace({_PLAIN_SQL}, '{dropped}', '{by}', 'g'), '[{_SPACE_SQL}]+', ' ', 'g')))"


HYPHENATED_SQL = _kept_sql(f"[^A-Za-z0-9{_SPACE_SQL}-]", "")
REVIEW_TEXT_PROFILES_SQL = f"""
SELECT review_id, {_kept_sql("[^A-Za-z]", " ")} AS letters, {HYPHENATED_SQL} AS hyphenated,
       {_kept_sql(f"[^A-Za-z0-9{_SPACE_SQL}]", "")} AS joined
FROM product_reviews
"""


def tokens_of(df: DataFrame, stopwords: list[str]) -> DataFrame:
    """review_id and tokens (clean text split on spaces, stop words removed)."""
    clean = X.clean_review(F.col("review_text"))
    return df.select("review_id", X.drop_stopwords(X.split_tokens(clean), stopwords).alias("tokens"))


def review_tokens(spark: SparkSession, folder: str, stopwords: list[str] | None = None) -> DataFrame:
    """Tokens of every review row with stop words removed, order and repeats kept."""
    return tokens_of(reviews(spark, folder), stopwords if stopwords is not None else default_stopwords())


def _distinct_tokens(spark: SparkSession, folder: str, stopwords: list[str] | None = None) -> DataFrame:
    return tokens_of(reviews(spark, folder).dropDuplicates(["review_id"]),
                     stopwords if stopwords is not None else default_stopwords())


def _kept_tokens(spark: SparkSession, folder: str, stopwords: list[str] | None = None) -> DataFrame:
    """``_distinct_tokens``, saved for steps that read them more than once, so that texts are cleaned only once."""
    return keep_table(_distinct_tokens(spark, folder, stopwords), scratch_path(spark, "review-tokens"))


def noun_lemmas(lexicon: DataFrame) -> DataFrame:
    """(term, value): each word's noun lemma, the smallest when listed twice."""
    return (lexicon.where(F.col("pos") == "n").groupBy(F.col("word").alias("term"))
            .agg(F.min("lemma").alias("value")))


def review_lemmas(spark: SparkSession, folder: str, stopwords: list[str] | None = None) -> DataFrame:
    """Each review token replaced by its noun lemma from the lexicon."""
    toks = _kept_tokens(spark, folder, stopwords)
    lex = noun_lemmas(read_table(spark, folder, "word_lemmas"))
    lem = TX.map_tokens(toks, "review_id", "tokens", lex, "lemmas").select("review_id", "lemmas")
    return reviews(spark, folder).select("review_id").join(lem, "review_id", "left")


def review_stems(spark: SparkSession, folder: str, stopwords: list[str] | None = None) -> DataFrame:
    """Porter stems of every review token (each distinct token stemmed once)."""
    toks = _distinct_tokens(spark, folder, stopwords).cache()
    stems = TX.stem_table(toks, "tokens")
    st = TX.map_tokens(toks, "review_id", "tokens", stems, "stems").select("review_id", "stems")
    return reviews(spark, folder).select("review_id").join(st, "review_id", "left")


def sentiment_label(overall, at: float = SENTIMENT_AT):
    return F.when(overall.isNull(), F.lit(None)).otherwise((overall >= at).cast("int"))


def review_sentiment_labels(spark: SparkSession, folder: str, at: float = SENTIMENT_AT) -> DataFrame:
    """1 when the star rating is at least ``at``, else 0; null rating stays null."""
    return reviews(spark, folder).select("review_id", "overall",
                                         sentiment_label(F.col("overall"), at).alias("sentiment"))


REVIEW_SENTIMENT_LABELS_SQL = """
SELECT review_id, overall, CASE WHEN overall IS NULL THEN NULL WHEN overall >= 4 THEN 1 ELSE 0 END AS sentiment
FROM product_reviews
"""


def balanced_sample(df: DataFrame, by: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, class size) rows per class, without replacement, chosen by a seeded hash.

    The per-class limit is a window limit Spark applies per partition before
    the shuffle, so a large class sends at most n rows per partition.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    w = Window.partitionBy(by).orderBy(order, *df.columns)
    return df.where(F.col(by).isNotNull()).withColumn("__r", F.row_number().over(w)) \
        .where(F.col("__r") <= n).drop("__r")


def balanced_review_sample(spark: SparkSession, folder: str, n: int = SAMPLE_PER_RATING,
                           seed: int = SEED) -> DataFrame:
    """The same number of reviews from every star rating."""
    return balanced_sample(reviews(spark, folder), "overall", n, seed).select("review_id", "overall")


def prepared_reviews(spark: SparkSession, folder: str, n: int = SAMPLE_PER_RATING, seed: int = SEED,
                     stopwords: list[str] | None = None) -> DataFrame:
    stop = stopwords if stopwords is not None else default_stopwords()
    sample = balanced_sample(reviews(spark, folder), "overall", n, seed) \
        .withColumn("__row", F.monotonically_increasing_id()).cache()
    toks = sample.select("__row", X.drop_stopwords(X.split_tokens(X.clean_review(F.col("review_text"))), stop)
                         .alias("tokens"))
    lex = noun_lemmas(read_table(spark, folder, "word_lemmas"))
    lem = TX.map_tokens(toks, "__row", "tokens", lex, "lemmas")
    out = sample.join(lem.select("__row", "lemmas"), "__row")
    return out.select("review_id", F.array_join("lemmas", " ").alias("review_cleaned_lemmatized"),
                      F.col("overall").cast("int").alias("overall"),
                      sentiment_label(F.col("overall")).alias("sentiment"))


def prepare_reviews_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Balance, clean, drop stop words, lemmatise, label, and save as delimited text."""
    return through_text(prepared_reviews(spark, folder), out or scratch_path(spark, "prepared-reviews"))


# ---------------------------------------------------------------- word statistics

def _tokens_with_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    df = reviews(spark, folder)
    toks = tokens_of(df.dropDuplicates(["review_id"]), default_stopwords())
    lab = df.select("review_id", sentiment_label(F.col("overall")).alias("sentiment"))
    return lab.join(toks, "review_id").where(F.col("sentiment").isNotNull() & F.col("tokens").isNotNull())


def top_words_by_sentiment(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Most frequent words per sentiment with word-cloud weights (count / class maximum)."""
    top = TX.top_terms_per_class(_tokens_with_sentiment(spark, folder), "sentiment", F.col("tokens"), k, "token")
    mx = top.groupBy("sentiment").agg(F.max("count").alias("__m"))
    return top.join(mx, "sentiment").select("sentiment", "rank", "token", "count",
                                             (F.col("count") / F.col("__m")).alias("weight"))


def top_trigrams_by_sentiment(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    """Most frequent three-token sequences per sentiment."""
    df = _tokens_with_sentiment(spark, folder)
    return TX.top_terms_per_class(df, "sentiment", TX.ngrams(F.col("tokens"), 3), k, "trigram") \
        .select("sentiment", "rank", "trigram", "count")


def review_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of each review as lists of cleaned tokens."""
    df = reviews(spark, folder).dropDuplicates(["review_id"])
    base = X.strip_links(X.decode_entities(X.strip_markup(F.col("review_text"))))
    pieces = df.select("review_id", F.posexplode(F.split(base, "[.!?]+")).alias("__i", "__p"))
    toks = pieces.select("review_id", "__i", X.split_tokens(X.ascii_words(F.col("__p"))).alias("tokens"))
    toks = toks.where(F.size("tokens") > 0)
    w = Window.partitionBy("review_id").orderBy("__i")
    return toks.select("review_id", F.row_number().over(w).cast("int").alias("sentence_no"), "tokens")


def review_corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, characters, tokens and vocabulary of the review corpus."""
    df = reviews(spark, folder).where(F.col("review_text").isNotNull())
    toks = df.select(F.length("review_text").alias("chars"),
                     X.split_tokens(X.clean_review(F.col("review_text"))).alias("t"))
    totals = toks.agg(F.count(F.lit(1)).alias("documents"), F.sum("chars").cast("long").alias("characters"),
                      F.sum(F.size("t")).cast("long").alias("tokens"))
    vocab = toks.select(F.explode("t").alias("w")).agg(F.count_distinct("w").alias("vocabulary"))
    return _side_by_side(totals, vocab)


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.withColumn("__k", F.lit(1)).join(b.withColumn("__k", F.lit(1)), "__k").drop("__k")


REVIEW_CORPUS_STATS_SQL = f"""
WITH d AS (SELECT review_text, {_CLEAN_SQL} AS c FROM product_reviews WHERE review_text IS NOT NULL),
t AS (SELECT unnest(list_filter(string_split(c, ' '), lambda x: x <> '')) AS w FROM d)
SELECT (SELECT COUNT(*) FROM d) AS documents, (SELECT SUM(length(review_text)) FROM d)::BIGINT AS characters,
       (SELECT COUNT(*) FROM t) AS tokens, (SELECT COUNT(DISTINCT w) FROM t) AS vocabulary
"""


# ---------------------------------------------------------------- vectors

def _train_vocabulary(toks: DataFrame) -> DataFrame:
    return (toks.where(is_training()).select(F.explode("tokens").alias("term"))
            .where(F.length("term") >= 2).distinct())


def bag_of_words(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    toks = _distinct_tokens(spark, folder).cache()
    vocab = _train_vocabulary(toks)
    counts = TX.term_counts(toks, "review_id", "tokens", vocab)
    return toks, vocab, counts


def review_bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts of every review over the training vocabulary."""
    return bag_of_words(spark, folder)[2]


def review_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed TF-IDF of every review on the training vocabulary, unit-length rows."""
    toks, _, counts = bag_of_words(spark, folder)
    train = toks.where(is_training()).select("review_id")
    return TX.tfidf(counts, "review_id", train)


def review_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """n / (classes x class size) per sentiment over training reviews."""
    lab = reviews(spark, folder).where(is_training()).select(sentiment_label(F.col("overall")).alias("sentiment")) \
        .where(F.col("sentiment").isNotNull())
    counts = lab.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    tot = counts.agg(F.sum("reviews").alias("__n"), F.count(F.lit(1)).alias("__c"))
    return _side_by_side(counts, tot).select(
        "sentiment", "reviews", (F.col("__n") / (F.col("__c") * F.col("reviews"))).alias("weight"))


REVIEW_CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT CASE WHEN overall >= 4 THEN 1 ELSE 0 END AS sentiment FROM product_reviews
           WHERE review_id % 5 <> 0 AND overall IS NOT NULL),
c AS (SELECT sentiment, COUNT(*) AS reviews FROM l GROUP BY 1)
SELECT sentiment, reviews, (SELECT SUM(reviews) FROM c) / ((SELECT COUNT(*) FROM c) * reviews) AS weight FROM c
"""


def review_sequences(spark: SparkSession, folder: str, vocab: int = 5000, length: int = 200) -> DataFrame:
    """Each review's lemmas as a fixed-length id sequence over a frequency-ranked vocabulary."""
    toks = _kept_tokens(spark, folder)
    lex = noun_lemmas(read_table(spark, folder, "word_lemmas"))
    lem = TX.map_tokens(toks, "review_id", "tokens", lex, "lemmas").cache()
    ids = TX.frequency_ids(lem.where(is_training()), "lemmas", vocab)
    rows = lem.select("review_id", F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas"))
    return TX.encode_sequences(rows, "review_id", "lemmas", ids, length)
