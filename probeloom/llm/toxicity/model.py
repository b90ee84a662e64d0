"""Train a toxicity model on a corpus and use it to score or filter documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    text_or_empty,
)
from probeloom.llm.toxicity.label_model import UNLABELLED, LabelModel, fit_label_model
from probeloom.llm.toxicity.linear import Features, LinearClassifier, fit_classifier
from probeloom.llm.toxicity.voters import (
    N_DENSE_FEATURES,
    N_WORD_FEATURES,
    VOTERS,
    VoterEnsemble,
    distinct_terms,
    word_features,
)
from probeloom.llm.words import Words, list_array, text_chunks
from probeloom.operators.groups import join_lookup
from probeloom.sources.scratch import materialize

THRESHOLD = 0.7

# Minimum toxic document frequency and lift (toxic rate over clean rate) for a learned term.
# 10x the labelled rows yields about 10x the spurious terms, so it requires one more document.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_LIFT = 12.0


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the model and the classifier's training sample, both held on the driver.

    Term counts use all labelled rows, and the label model uses all documents. The classifier is
    fitted on distinct texts taken in hash order, up to the `rows` and `text_bytes` limits.
    """

    lexicon_terms: int = 5_000
    rows: int = 10_000
    text_bytes: int = 32 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: Column) -> Column:
        """Return the document-level toxicity probability, computed from the text alone."""
        ensemble, classifier = self.panel, self.classifier

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for chunk in text_chunks([pa.record_batch({"text": texts})]):
                words = Words.of_letters(chunk["text"])
                _, dense = ensemble.examine(chunk["text"], words)
                features = Features(dense, word_features(words), N_WORD_FEATURES)
                scores.append(classifier.probabilities(features))
            return pa.array(np.concatenate(scores))

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train on all documents and on `labels` (doc_id, toxic), which may be sparse or empty.

    Labelled rows provide a lexicon for the corpus's languages and anchor the label model's classes.
    Labels with a null in either column are dropped, and conflicting labels for an id resolve to
    toxic. A model trained on an empty corpus flags nothing as toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    label_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    label_df = materialize(
        label_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = select_id_and_text(docs)
    ensemble = VoterEnsemble(
        _learn_lexicon(join_lookup(texts, label_df, ["doc_id"]), limits.lexicon_terms)
    )

    votes_df = materialize(_compute_votes(texts, ensemble))
    votes_df = join_lookup(votes_df, label_df, ["doc_id"], "left").fillna(
        {"label": UNLABELLED}
    )
    counts = votes_df.groupBy("votes", "label").count().toArrow()
    counts = counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    label_model = fit_label_model(
        *(column.to_numpy() for column in counts.columns), len(VOTERS)
    )

    sample = _draw_sample(votes_df, limits)
    targets = label_model.posterior(
        sample["votes"].to_numpy(), sample["label"].to_numpy()
    )
    features = _extract_sample_features(texts, sample["draw"].to_numpy(), ensemble)
    return ToxicityModel(ensemble, label_model, fit_classifier(features, targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, score, predicted) for each row, with predicted = 1 if score >= threshold.

    Null text gets the same low score as empty text. Null and duplicate ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _learn_lexicon(labelled: DataFrame, n_terms: int) -> tuple[str, ...]:
    """Return up to `n_terms` words and stems most strongly associated with toxic documents."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            terms = distinct_terms(Words.of_letters(chunk["text"]))
            yield pa.record_batch({"label": chunk["label"], "terms": terms})

    deduplicated = materialize(_deduplicate_labelled(labelled))
    toxic_count = F.count_if(F.col("label") == 1)
    clean_count = F.count_if(F.col("label") == 0)
    n_toxic, n_clean = deduplicated.agg(toxic_count, clean_count).first()
    if not n_toxic or not n_clean:
        return ()
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    min_support = max(_MIN_TOXIC_DOCUMENTS, round(math.log10(n_toxic + n_clean)))
    top_terms = (
        join_lookup(labelled, deduplicated, ["doc_id"], "left_semi")
        .mapInArrow(extract_terms, "label int, terms array<string>")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(toxic_count.alias("toxic"), clean_count.alias("clean"))
        .filter((F.col("toxic") >= min_support) & (lift >= _MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term")
        .limit(n_terms)
    )
    return tuple(row.term for row in top_terms.collect())


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    """Return (doc_id, label), keeping the lowest doc_id per label and minimum shingle hash.

    Without this, every word in a heavily duplicated toxic text would look toxic.
    """

    def compute_min_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, offsets = Words.between_spaces(chunk["text"]).shingle_hashes(5)
            non_empty = np.diff(offsets) > 0
            min_hashes = np.minimum.reduceat(
                hashes.view(np.int64), offsets[:-1][non_empty]
            )
            yield chunk.select(["doc_id", "label"]).filter(non_empty).append_column(
                "family", min_hashes
            )

    hashed = labelled.mapInArrow(
        compute_min_hashes, "doc_id bigint, label int, family bigint"
    )
    return (
        hashed.groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )


def _compute_votes(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            votes, _ = ensemble.examine(chunk["text"], Words.of_letters(chunk["text"]))
            yield chunk.drop_columns("text").append_column("votes", pa.array(votes))

    hashed = texts.withColumns(
        {"draw": F.xxhash64("text"), "n_bytes": F.octet_length("text")}
    )
    return hashed.mapInArrow(
        apply_voters, "doc_id bigint, draw bigint, n_bytes int, votes bigint"
    )


def _draw_sample(votes_df: DataFrame, limits: TrainingLimits) -> pa.Table:
    """Return (draw, votes, label, n_bytes) for the sampled texts, sorted by text hash (`draw`)."""
    columns = (F.max(name).alias(name) for name in ("votes", "label", "n_bytes"))
    sample = (
        votes_df.groupBy("draw")
        .agg(*columns)
        .orderBy("draw")
        .limit(limits.rows)
        .toArrow()
    )
    # Cap the size estimate: even a very long text has at most N_WORD_FEATURES word features.
    sizes = np.minimum(sample["n_bytes"].to_numpy(), 2 * N_WORD_FEATURES)
    return sample.filter(np.cumsum(sizes) <= limits.text_bytes)


def _extract_sample_features(
    texts: DataFrame, hashes: np.ndarray, ensemble: VoterEnsemble
) -> Features:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of_letters(chunk["text"])
            _, dense = ensemble.examine(chunk["text"], words)
            rows = list_array(
                np.arange(len(chunk) + 1) * N_DENSE_FEATURES, dense.ravel()
            )
            columns = {
                "draw": chunk["draw"],
                "dense": rows,
                "words": word_features(words),
            }
            yield pa.record_batch(columns)

    is_sampled = F.col("draw") <= int(hashes[-1]) if len(hashes) else F.lit(False)
    feature_table = (
        texts.select(F.xxhash64("text").alias("draw"), "text")
        .filter(is_sampled)
        .mapInArrow(
            extract_features, "draw bigint, dense array<boolean>, words array<int>"
        )
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    dense = feature_table["dense"].combine_chunks().flatten().to_numpy(False)
    words = feature_table["words"].combine_chunks()
    return Features(dense.reshape(-1, N_DENSE_FEATURES), words, N_WORD_FEATURES)
