"""Queries for the individual model stages: tokenization, embedding, pooling and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from argumark.models.model import Head
from argumark.models.store import load_model, read_heads
from argumark.models.tokenizers import WordPieceTokenizer
from argumark.operators import encoding, inference
from argumark.plans import embeddings
from argumark.queries.data import DataFolder
from argumark.schemas import HEAD_CLASSES, SCORES

# Dimension of each hidden state in the ``encoder_outputs`` table.
STATE_WIDTH = 8


def tokenize_truncate_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each discourse with its essay as 512 token ids and an attention mask."""
    data = DataFolder(spark, data_dir)
    model = data.encoders()
    padded = encoding.with_padding(encoding.tokenize(*data.corpus(), model), model)
    return padded.select("pos", "ids", "attention_mask", "n_tokens")


def tokenize_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each discourse with its essay as subword ids, preserving the content of out-of-vocabulary words."""
    model = load_model(spark, data_dir, with_heads=False, tokenizer=WordPieceTokenizer)
    return encoding.tokenize(
        *DataFolder(spark, data_dir).corpus(), model
    ).withColumnRenamed("n_tokens", "n_pieces")


def embed_discourses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each discourse in the context of its essay, store the embeddings, and return one row per dimension."""
    data = DataFolder(spark, data_dir)
    stored_embeddings = embeddings.store_embeddings(
        *data.corpus(), data.encoders().folds(0), data.output()
    )
    return stored_embeddings.select("pos", posexplode("vector").alias("dim", "pooled"))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each essay's text on its own and return one row per dimension."""
    data = DataFolder(spark, data_dir)
    embedded = data.essays().withColumn(
        "vector", inference.text_vector(data.encoders().folds(0), "essay_text")
    )
    return embedded.select("essay_id", posexplode("vector").alias("dim", "pooled"))


def masked_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the stored hidden states, excluding padding, and return one row per dimension."""
    data = DataFolder(spark, data_dir)
    pooled = embeddings.pool_encoder_outputs(
        data["encoder_outputs"], STATE_WIDTH, data.output()
    )
    return pooled.select(
        "output_id", posexplode("vector").alias("dim", "pooled"), "n_tokens"
    )


def classify_encoder_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logits, named class probabilities and the top class for each encoder output, or nulls if it is invalid."""
    logits = (
        col("logits")[index].alias(f"logit_{index}")
        for index in range(len(HEAD_CLASSES))
    )
    return encoding.classify_vectors(*_load_pooled_outputs(spark, data_dir)).select(
        "output_id", *logits, *SCORES, "top_class"
    )


def linear_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logits for valid encoder outputs, one row per class in the head's class order."""
    logits = encoding.with_logits(*_load_pooled_outputs(spark, data_dir))
    return logits.select("output_id", posexplode("logits").alias("class_no", "logit"))


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities for valid encoder outputs, one row per class in the head's class order."""
    predictions = encoding.classify_vectors(*_load_pooled_outputs(spark, data_dir))
    return predictions.select(
        "output_id", posexplode("probabilities").alias("class_no", "probability")
    )


def name_class_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities for valid encoder outputs, one named column per class, starting with Ineffective."""
    predictions = encoding.classify_vectors(*_load_pooled_outputs(spark, data_dir))
    return predictions.filter(col("problem").isNull()).select("output_id", *SCORES)


def _load_pooled_outputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Head]:
    """Return the pooled ``encoder_outputs`` and the first checkpoint's classification head."""
    pooled = encoding.pool_states(
        DataFolder(spark, data_dir)["encoder_outputs"], STATE_WIDTH
    )
    return pooled, read_heads(spark, data_dir)[0]
