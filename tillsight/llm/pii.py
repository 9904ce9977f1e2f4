"""PII detection and redaction using candidate generators and gradient-boosted trees.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always accepted. Looser
patterns generate additional, overlapping candidates. The trees score each candidate on its format and context, and it
is accepted if its calibrated probability exceeds its generator's threshold. Inference is a single projection of
DataFrame functions with no shuffle. Only training, on a bounded sample of labelled candidates, uses NumPy.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import boosting
from tillsight.llm.columns import let, prefix_scan, shifted, sigmoid, text_or_empty
from tillsight.llm.pii_candidates import GENERATORS, features, find_matches
from tillsight.llm.pii_examples import generate_synthetic_examples
from tillsight.sources.scratch import materialize

MAX_EXAMPLES = 12_000
TARGET_PRECISION = 0.98
MIN_THRESHOLD = 0.5
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their Platt scaling coefficients, and a probability threshold for each generator."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: list[float]


def _with_matches(df: DataFrame) -> DataFrame:
    """Add the ``certain`` and ``candidates`` array columns. ``text`` must be non-null."""
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))
    text = F.col("text")
    match_arrays = {"certain": [], "candidates": []}
    for index, generator in enumerate(GENERATORS):
        matches = F.when(
            F.col("hints")[hints.index(generator.hint)], find_matches(text, index)
        )
        if generator.certain:
            match_arrays["certain"].append(
                F.filter(matches, lambda match: generator.certain(match["value"]))
            )
        else:
            match_arrays["candidates"].append(matches)
    hints_df = df.withColumn("hints", F.array(*(text.rlike(hint) for hint in hints)))
    return hints_df.withColumns(
        {
            name: F.flatten(F.array_compact(F.array(*arrays)))
            for name, arrays in match_arrays.items()
        }
    )


def fit_span_model(
    annotated_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train a model on rows of ``text`` and ``spans``, an array of the ``start`` and ``end`` of all PII in the text.

    A candidate is labelled positive if at least half of it lies within one span. At most ``max_examples`` candidates
    are collected to the driver, and the final trees are trained on all of them. Probabilities are calibrated on
    out-of-fold predictions, with folds grouped by ``wording`` if that column exists and by text otherwise. The same
    predictions set each generator's threshold as low as ``precision`` allows, but not below 0.5. Null ``spans`` are
    treated as empty. If there are no candidates, the returned model rejects every candidate.
    """
    candidate = F.col("candidate")

    def covers_candidate(span: Column) -> Column:
        overlap = F.least(span["end"], candidate["end"]) - F.greatest(
            span["start"], candidate["start"]
        )
        return 2 * overlap >= candidate["end"] - candidate["start"]

    fold = F.pmod(
        F.xxhash64("wording" if "wording" in annotated_df.columns else "text"),
        F.lit(CALIBRATION_FOLDS),
    )
    matches_df = _with_matches(
        materialize(
            annotated_df.select(
                text_or_empty().alias("text"), "spans", fold.alias("fold")
            )
        )
    )
    feature_rows = (
        matches_df.withColumn("turn", F.xxhash64("text"))
        .withColumn("candidate", F.explode("candidates"))
        .select(
            "turn",
            "fold",
            "candidate.generator",
            features(candidate).alias("features"),
            F.exists("spans", covers_candidate).eqNullSafe(True).alias("right"),
        )
    )
    sample = feature_rows.orderBy(*feature_rows.columns).take(max_examples)
    if not sample:
        return SpanModel([0.0], 1.0, 0.0, [1.0] * len(GENERATORS))

    _, folds, generator_indices, feature_rows, labels = map(np.array, zip(*sample))
    margins = np.zeros(len(sample))
    for holdout in (folds == fold for fold in np.unique(folds)):
        margins[holdout] = boosting.predict_margins(
            boosting.fit_trees(feature_rows[~holdout], labels[~holdout]),
            feature_rows[holdout],
        )
    slope, intercept = boosting.fit_platt_scaling(margins, labels)
    probabilities = boosting.expit(slope * margins + intercept)
    generator_masks = (generator_indices == index for index in range(len(GENERATORS)))
    thresholds = [
        boosting.threshold_for_precision(
            probabilities[mask], labels[mask], precision, MIN_THRESHOLD
        )
        for mask in generator_masks
    ]
    return SpanModel(
        boosting.fit_trees(feature_rows, labels), slope, intercept, thresholds
    )


def fit_default_span_model(
    spark: SparkSession, docs: DataFrame | None = None
) -> SpanModel:
    """Train a model on synthetic PII and hard negatives, embedded in context sampled from ``docs`` if given."""
    return fit_span_model(
        generate_synthetic_examples(spark, MAX_EXAMPLES * 3 // 4, docs)
    )


def _build_sortable_span(match: Column, probability: Column, certain: bool) -> Column:
    """Build a span struct that sorts by start, then longest first, certain first and most probable first."""
    return F.struct(
        match["start"].alias("start"),
        F.struct(-match["end"], F.lit(not certain), -probability).alias("precedence"),
        match["end"].alias("end"),
        F.lit([generator.kind for generator in GENERATORS])[match["generator"]].alias(
            "kind"
        ),
        probability.alias("probability"),
        F.lit(certain).alias("certain"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over a sorted array of spans."""
    return prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    """Add the ``spans`` column. ``text`` must be non-null."""

    def span_if_accepted(match: Column, margin: Column) -> Column:
        probability = sigmoid(model.slope * margin + model.intercept)
        return F.when(
            probability > F.lit(model.thresholds)[match["generator"]],
            _build_sortable_span(match, probability, certain=False),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            let(_running_max_end(spans), shifted),
            lambda prev_max_ends: F.filter(
                spans,
                lambda span, i: span["certain"] | (span["end"] > prev_max_ends[i]),
            ),
        )

    features_df = _with_matches(df).withColumn(
        "described", F.transform("candidates", features)
    )
    margins = F.expr(
        f"transform(described, features -> {boosting.margin_sql(model.trees, 'features')})"
    )
    certain_spans = F.transform(
        "certain", lambda match: _build_sortable_span(match, F.lit(1.0), certain=True)
    )
    sorted_spans = F.sort_array(
        F.concat(
            certain_spans,
            F.array_compact(F.zip_with("candidates", margins, span_if_accepted)),
        )
    )
    spans = F.transform(
        let(sorted_spans, drop_nested_spans), lambda span: span.dropFields("precedence")
    )
    return features_df.select(*df.columns, spans.alias("spans"))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row, with spans sorted by start.

    Each span has ``start``, ``end``, ``kind``, ``probability`` and ``certain``. Offsets are in code points and the end
    is exclusive. Certain spans are always kept, even where kinds overlap. A predicted span is dropped if it is nested
    in another span; for identical offsets, the certain span wins, then the more probable one.

    Null or empty text has no spans, and long text is not truncated. Duplicate rows and null ids are preserved, extra
    columns are ignored, and empty input returns no rows.
    """
    return _with_spans(
        docs.select("doc_id", text_or_empty().alias("text")), model
    ).drop("text")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for the first span's kind.

    The text is sliced as UTF-32, whose fixed width avoids scanning from the start to locate a code point.
    """

    def build_redacted_text(bindings: Column) -> Column:
        utf32_bytes = bindings["wide"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    max_ends = F.array_prepend(_running_max_end(spans), 0)
    return let(
        F.struct(
            F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"),
            max_ends.alias("reach"),
        ),
        build_redacted_text,
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans that ``detect_pii`` finds in ``text`` with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged into one placeholder. Null text and text without
    spans are left unchanged.
    """
    spans_df = _with_spans(
        docs.select(F.struct("*").alias("row"), text_or_empty().alias("text")), model
    )
    redacted_text = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("row.text"))
    return spans_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
