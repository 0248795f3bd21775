"""Toxicity of documents: gradient-boosted trees over a few dense features.

The features are densities of insulting words, how often these stand near a
second-person pronoun, capitals, punctuation, and words with digits or signs
inside, as people write to get past filters.  The list of insulting words
is learned from the labelled texts, so it covers every language they do.  The
trees' scores are calibrated by isotonic regression on rows they did not see.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import plain_words, stored, text_or_empty, word_count

#: Labelled rows that the model is fitted on at most.
MAX_TRAINING_ROWS = 20_000
#: Words in the learned list, with room for those of several languages.
LEXICON_SIZE = 1_000
#: A word is listed if so many toxic texts have it, and toxic texts so many times as often as others.
LEAST_TEXTS, LEAST_RATIO = 3, 8.0
PRONOUNS = ("you", "your", "yours", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "ton", "vous",
            "votre", "tú", "ti", "tus", "usted", "vosotros")
FEATURES = ("lexicon_density", "lexicon_hits", "near_pronoun", "capitals", "punctuation", "obfuscation", "length")


def learn_lexicon(rows: DataFrame) -> list[str]:
    """Words that mark toxic texts in rows of (text, label), the strongest first."""
    totals = rows.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    words = rows.select("label", F.explode(F.array_distinct(plain_words("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    ratio = ((F.col("toxic") + 0.5) / (totals.toxic + 1)) / ((F.col("clean") + 0.5) / (totals.clean + 1))
    strongest = (counts.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
                 .orderBy((F.col("toxic") * F.log(ratio)).desc(), "word").limit(LEXICON_SIZE))
    return [r.word for r in strongest.collect()]


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` with the columns FEATURES in place of ``text``; an empty text has zeros."""
    kept = [c for c in docs.columns if c != "text"]
    text = text_or_empty("text")
    # One sign a word: x for an insult, p for a pronoun.
    signs = F.array_join(F.transform(plain_words(text), lambda w: F.when(w.isin(lexicon), "x").when(
        w.isin(*PRONOUNS), "p").otherwise("-")), "")
    counted = docs.select(*kept, text.alias("text"), signs.alias("signs"),
                          F.greatest(word_count(text), F.lit(1)).alias("words"))
    counted = counted.withColumn("insults", F.regexp_count("signs", F.lit("x")))
    letters = F.greatest(F.length("text"), F.lit(1))
    columns = [F.col("insults") / F.col("words"), F.col("insults"),
               F.regexp_count("signs", F.lit("p.{0,3}?x")) / F.col("words"),
               F.regexp_count("text", F.lit(r"\p{Lu}")) / letters,
               F.regexp_count("text", F.lit(r"[!?*#$%&]")) / letters,
               F.regexp_count("text", F.lit(r"[0-9@$*!]\p{L}")) / F.col("words"), F.log(F.col("words").cast("double"))]
    return counted.select(*kept, *[c.cast("double").alias(name) for c, name in zip(columns, FEATURES)])


def fit(rows: DataFrame) -> list[Transformer]:
    """Trees and calibration fitted on rows of (id, label, *FEATURES), both labels present."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).coalesce(4)
    held = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    trees = GBTClassifier(maxIter=20, maxDepth=3, seed=7, featuresCol="features", labelCol="label").fit(
        vectors.where(~held))
    scored = trees.transform(vectors.where(held)).select(
        F.col("label").cast("double").alias("label"), vector_to_array("probability")[1].alias("raw"))
    if not scored.head(1):
        return [trees]
    return [trees, IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(scored)]


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(id, score) of every document, the score being the calibrated chance that it is toxic.

    ``labels`` has two columns, the id and 1 for toxic or 0; of more than
    ``max_training_rows`` labels a fixed sample is used.  Null labels and ids
    teach nothing.  Null and empty texts are scored like any other.  If the
    labelled texts are not of both kinds, every score is their mean label, or 0 without any.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.toDF("id", "label").where("id IS NOT NULL AND label IN (0, 1)")
    sample = known.orderBy(F.xxhash64("id"), "label").limit(max_training_rows)
    rows = stored(docs.join(F.broadcast(sample), "id"), "labelled")
    kinds = {r.label for r in rows.select("label").distinct().collect()}
    if len(kinds) < 2:
        return docs.select(F.col("id").alias(id_col), F.lit(float(max(kinds, default=0))).alias("score"))
    lexicon = learn_lexicon(rows)
    trees, *calibration = fit(stored(with_features(rows, lexicon), "features"))
    scored = trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_features(docs, lexicon)))
    raw = scored.select("id", vector_to_array("probability")[1].alias("raw"))
    calibrated = calibration[0].transform(raw) if calibration else raw.withColumnRenamed("raw", "score")
    return calibrated.select(F.col("id").alias(id_col), "score")
