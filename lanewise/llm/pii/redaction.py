"""Detect and redact PII spans in documents."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.pii.candidates import PII_KINDS, find_candidates
from lanewise.llm.pii.detector import PiiDetector
from lanewise.llm.pii.expressions import let, prefix_scan


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))


def _select_accepted_candidates(text: Column, detector: PiiDetector) -> Column:
    """Return candidates that pass a format check or meet their threshold, each sorted before the spans it contains."""

    def score_candidate(candidate: Column) -> Column:
        probability = F.when(candidate["proven"], 1.0).otherwise(
            detector.probability(candidate)
        )
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("longest_first"),
            (~candidate["proven"]).alias("added"),
            (1 - probability).alias("doubt"),
            candidate["kind"].alias("kind"),
            candidate["end"].alias("end"),
        )

    def is_accepted(span: Column) -> Column:
        return ~span["added"] | (
            1 - span["doubt"] >= F.lit(detector.thresholds)[span["kind"]]
        )

    return F.sort_array(
        F.filter(F.transform(find_candidates(text), score_candidate), is_accepted)
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop model-detected spans that are fully covered by preceding spans."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span["added"] | (span["end"] > max_ends[i])
        )

    return let(_running_max_end(spans), filter_spans)


def detect_pii_spans(text: Column, detector: PiiDetector) -> Column:
    """Return an array of `(kind, start, end, proven, probability)`, sorted by start, then by `PII_KINDS` order."""

    def with_sort_key(span: Column) -> Column:
        output_span = F.struct(
            F.lit(list(PII_KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["added"]).alias("proven"),
            (1 - span["doubt"]).alias("probability"),
        )
        return F.struct(
            span["start"].alias("start"),
            span["kind"].alias("kind"),
            output_span.alias("span"),
        )

    return F.sort_array(
        F.transform(
            let(_select_accepted_candidates(text, detector), _drop_covered_spans),
            with_sort_key,
        )
    )["span"]


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as `[EMAIL]`. Overlapping spans share the first span's tag."""

    # Spark locates a code point by scanning from the start of the string. Fixed-width UTF-32 allows direct indexing.
    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    encoded_text = F.encode(text, "UTF-32")
    redacted_text = let(
        encoded_text,
        lambda utf32_bytes: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans` by running `detect_pii_spans` on the full `text`. Offsets are in code points; ends are exclusive.

    Email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers are validated by
    format, marked `proven` and always included, even if they overlap. Other spans come from the model. Null or
    empty text yields no spans. Runtime is roughly linear in text length, regardless of content.
    """
    return docs.withColumn(
        "spans",
        let(F.make_valid_utf8("text"), lambda text: detect_pii_spans(text, detector)),
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace `detect_pii_spans` matches in `text` with tags. Texts without PII, nulls and other columns are preserved."""

    def redact(text: Column) -> Column:
        return let(
            detect_pii_spans(text, detector), lambda spans: redacted(text, spans)
        )

    return docs.withColumn("text", let(F.make_valid_utf8("text"), redact))
