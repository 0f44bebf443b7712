"""Learn from review text whether a reviewer recommends the game.

Spark ML pipeline: words (runs of letters, digits and apostrophes,
lower-cased) are hashed into a fixed-width presence vector and fed to an
L2-regularised logistic regression.  Only the text is an input, so identical
texts get identical probabilities.  The fitted pipeline is saved so later
exports can be scored without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
TOKEN_GAPS = r"[^\p{L}\p{N}']+"
REG_PARAM = 0.1
MAX_ITER = 30


def labelled_reviews(user_reviews: DataFrame) -> DataFrame:
    """Review elements with non-null recommend: (line_no, pos, text, label)."""
    return (user_reviews.select("line_no", F.posexplode("reviews").alias("pos", "r"))
            .where(F.col("r.recommend").isNotNull())
            .select("line_no", "pos", F.coalesce("r.review", F.lit("")).alias("text"),
                    F.col("r.recommend").cast("double").alias("label")))


def is_held_out(line_no) -> F.Column:
    """Examples of every fifth record (line_no divisible by 5) are held out."""
    return F.pmod(line_no, F.lit(5)) == 0


def recommend_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_GAPS,
                            gaps=True, toLowercase=True)
    presence = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES,
                         binary=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITER,
                               regParam=REG_PARAM)
    return Pipeline(stages=[tokens, presence, model])


def fit(user_reviews: DataFrame) -> PipelineModel:
    train = labelled_reviews(user_reviews).where(~is_held_out(F.col("line_no")))
    return recommend_pipeline().fit(train)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """(line_no, pos, probability that recommend is true)."""
    return model.transform(examples).select(
        "line_no", "pos", vector_to_array("probability")[1].alias("probability"))


def review_recommend_classifier(user_reviews: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Train on the kept-in examples, save the model, score the held-out ones."""
    model = fit(user_reviews)
    if model_dir:
        model.write().save(model_dir)
    held_out = labelled_reviews(user_reviews).where(is_held_out(F.col("line_no")))
    return score(model, held_out)


def review_elements_text(user_reviews: DataFrame) -> DataFrame:
    """Every review element of an export as (line_no, pos, text), recommend not needed."""
    return (user_reviews.select("line_no", F.posexplode("reviews").alias("pos", "r"))
            .select("line_no", "pos", F.coalesce("r.review", F.lit("")).alias("text")))


def score_export(model_dir: str, user_reviews: DataFrame) -> DataFrame:
    """Score every review of a later export with a saved model, without retraining."""
    return score(PipelineModel.load(model_dir), review_elements_text(user_reviews))
