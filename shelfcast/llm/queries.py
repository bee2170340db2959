"""Reports that run each corpus operator on a data directory's ``documents`` or ``embeddings`` and summarise the output.

Texts and token ids are replaced by digests, so that results are cheap to compare across runs or with other tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.literals import collection_literal
from shelfcast.llm.alignment import align_documents, count_links, score_links
from shelfcast.llm.bpe import decode_documents, encode_documents
from shelfcast.llm.documents import in_fold, read_table, settle
from shelfcast.llm.embeddings import quantize
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.mixing import cyclic_source_weights, plan_mix
from shelfcast.llm.quality import assess_quality
from shelfcast.llm.secret_scan import SECRET_KINDS, scan_secrets
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.suffix_dedup import remove_repeated_passages
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.top_k import nearest_neighbours
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from shelfcast.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from shelfcast.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2
# The number of folds, and the index of the fold held out from training.
TOXICITY_HOLD_OUT = (5, 0)
LANGUAGE_HOLD_OUT = (4, 2)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and spans (``kind:start:end``) of each document's secrets, and which of them look live.

    A span covers the whole match, so for an assignment it starts at the variable name. Each document represents a
    repository, and its source represents the owner.
    """

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column) -> Column:
        kinds = collection_literal(
            [kind.name for kind in SECRET_KINDS], "array<string>"
        )

        def to_sortable_span(secret: Column) -> Column:
            span = F.concat_ws(
                ":", secret["kind"], secret["match_start"], secret["end"]
            )
            return F.struct(
                secret["match_start"],
                F.array_position(kinds, secret["kind"]),
                span.alias("span"),
            )

        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind.name))
            .cast("long")
            .alias(f"n_{kind.name}")
            for kind in SECRET_KINDS
            if kind.base
        ),
        F.sha2(format_spans(filter_secrets("base", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group after whitespace normalisation, and which member is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, cyclic_source_weights(docs))
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def bpe_round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded text."""
    return bpe_round_trip(read_table(spark, data_dir, "documents"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and predicted label. A fifth of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 100 bytes or more of earlier text, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal, and the smallest id among its near-duplicates."""
    duplicates = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. A quarter of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, length and checksum."""
    output_path = out_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality signals, whether it is kept, and the probability that it is good."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *signals, "base_failed", "kept", "p_good")


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment between two tokenizers, and how common its links are in the corpus."""
    aligned = align_documents(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return (
        score_links(aligned, count_links(aligned))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's whitened values on the top 32 components, with the measured error of their covariance.

    The vectors are first quantized to integers around one million, so that their ``deviation`` from the mean is exact.
    """
    vectors = settle(
        quantize(read_table(spark, data_dir, "embeddings"), scale=64, offset=1_000_000)
    )
    model = fit_whitening(vectors)
    whitened = settle(
        whiten(vectors, model)
        .withColumn("deviation", scaled_squared_distance(model.moments))
        .drop("embedding")
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(
            collection_literal(model.explained.tolist(), "array<double>"), "pos"
        ).alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def nearest_neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five neighbours by inner product, quantized at scale 256, for each vector id divisible by 50."""
    vectors = settle(quantize(read_table(spark, data_dir, "embeddings"), scale=256))
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the data directory's ``labels``, excluding the held-out fold."""
    return fit_toxicity_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*TOXICITY_HOLD_OUT)
        ),
    )


def bpe_round_trip(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Encode and decode each row, and return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    If ``keep_ids`` is set, also return ``id_bytes``, the token ids as little-endian 32-bit integers.
    """
    encoded = encode_documents(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        *(["id_bytes"] if keep_ids else []),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        decode_documents(encoded)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )
