"""License detection using a paragraph classifier whose predictions are confirmed by templates.

A multinomial logistic regression over word unigrams and bigrams is trained on noisy copies of each
family's notices. The `unknown` class is trained on notices of other licenses, hard negatives and
paragraphs sampled from the corpus. The model is then calibrated by fitting a temperature and an
`unknown` class offset on held-out examples. Scanning runs entirely in Spark SQL and only shuffles
paragraphs that contain a known term, encoded as lists of term ids.

A notice may wrap over any number of lines, so consecutive lines are also classified together if
they all contain bigrams from the same template, including bigrams that span a line break.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.functions.columns import nested_literal, evaluate_once, let, named_struct
from txnwatch.functions.hashing import KeyedRandom
from txnwatch.llm import license_templates as notices
from txnwatch.llm.fitting import bounded_sample
from txnwatch.operators.skew import lookup_join
from txnwatch.runtime.workspace import materialize

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *sorted({*notices.LICENSE_NAMES, *notices.LICENSE_EXCERPTS}))

_WORD_BREAK = r"[^\p{L}\p{N}]+"

# Training copies per notice. All but the first drop each word with probability _NOISE_RATE.
_COPIES_PER_EXAMPLE = 4
_NOISE_RATE = 0.08
_HOLDOUT_FRACTION = 0.25
_L2_PENALTY = 1e-4
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over `FAMILIES`. Its size is bounded by the notices, not by the corpus."""

    vocabulary: list[str]
    # Indexed as intercepts[family], weights[term][family] and templates[family][template].
    # Each template is a list of term ids.
    intercepts: list[float]
    weights: list[list[float]]
    templates: list[list[list[int]]]
    # Inverted index from each bigram to the ids of the templates that contain it.
    pairs: dict[str, list[int]]

    def classify(
        self, documents: DataFrame, separator: str = "\n", min_similarity: float = 0.8
    ) -> DataFrame:
        """Return a prediction per `doc_id` and zero-based `paragraph` that contains a known term.

        Other paragraphs are implicitly unknown. `family` is the most likely class, with ties
        broken by name, and `probability` is its calibrated probability. `similarity` is the
        highest fraction of terms matched in any of that family's templates, and determines
        `confirmed`. Texts are not truncated, and null or empty texts produce no rows. Duplicate
        rows count once. Other columns are ignored.

        A notice that is only confirmed by merging consecutive paragraphs gets an additional row
        spanning `paragraph` to `last_paragraph`. Spans never cross a paragraph without words.
        """
        lines = materialize(self._known_terms(documents, separator))
        line_predictions = self._judge(
            lines.withColumn("last_paragraph", F.col("paragraph")), min_similarity
        )
        span_predictions = self._judge(_merge_wrapped_lines(lines), min_similarity)
        wrapped_notices = _drop_overlapping_notices(
            span_predictions.union(
                line_predictions.select(span_predictions.columns)
            ).filter("confirmed")
        )
        location_cols = "doc_id", "paragraph", "last_paragraph"
        prediction_cols = "family", "probability", "similarity", "confirmed"
        distinct_lines = (
            line_predictions.filter(F.size("numbers") > 0)
            .select(*location_cols, *prediction_cols, "wording")
            .distinct()
        )
        return distinct_lines.drop("wording").union(
            wrapped_notices.select(*location_cols, *prediction_cols)
        )

    def scan(
        self, documents: DataFrame, separator: str = "\n", min_similarity: float = 0.8
    ) -> DataFrame:
        """Return the sorted, confirmed `licenses` and `n_notices` for each `doc_id`.

        `license`, `probability` and `paragraph` describe the highest-probability notice, taking
        the earliest on a tie. Without a confirmed notice, `license` is `unknown` and the other two
        are null. Rows with the same id, including null, are aggregated together.
        """
        top_notice = F.min_by(
            F.struct("family", "probability", "paragraph"),
            F.struct(-F.col("probability"), "paragraph", "family"),
        )
        summaries = (
            self.classify(documents, separator, min_similarity)
            .filter("confirmed")
            .groupBy("doc_id")
            .agg(
                top_notice.alias("surest"),
                F.sort_array(F.collect_set("family")).alias("licenses"),
                F.count("*").alias("n_notices"),
            )
        )
        return lookup_join(
            documents.select("doc_id").distinct(), summaries, ["doc_id"]
        ).select(
            "doc_id",
            F.coalesce("surest.family", F.lit(UNKNOWN)).alias("license"),
            "surest.probability",
            "surest.paragraph",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        )

    def _known_terms(self, documents: DataFrame, separator: str) -> DataFrame:
        """Return each paragraph's term ids (`numbers`) and the `templates` it shares a bigram with.

        `broken` describes the bigram that spans the boundary with the previous paragraph.
        """
        term_to_id = {term: term_id for term_id, term in enumerate(self.vocabulary)}
        entries = [
            {
                "term": term,
                "number": term_to_id.get(term),
                "templates": self.pairs.get(term),
            }
            for term in sorted({*term_to_id, *self.pairs})
        ]
        entries_array = nested_literal(
            entries, "array<struct<term:string,number:int,templates:array<int>>>"
        )
        term_lookup = _single_row_df(documents.sparkSession).select(
            F.inline(entries_array)
        )

        def with_boundary_bigrams(paragraphs: Column) -> Column:
            def add_bigram(paragraph: Column, index: Column) -> Column:
                previous_word = F.try_element_at(
                    F.get(paragraphs, index - 1)["words"], F.lit(-1)
                )
                return paragraph.withField(
                    "pair",
                    F.concat(previous_word, F.lit(" "), F.get(paragraph["words"], 0)),
                )

            return F.transform(paragraphs, add_bigram)

        paragraphs = F.transform(
            F.split("text", separator),
            lambda paragraph: named_struct(
                wording=F.xxhash64(paragraph), words=_tokenize(paragraph)
            ),
        )
        indexed_paragraphs = F.posexplode_outer(
            let(paragraphs, with_boundary_bigrams)
        ).alias("paragraph", "part")
        terms = F.concat(
            F.array("part.pair"), _unigrams_and_bigrams(F.col("part.words"))
        )
        is_within_paragraph = F.col("place") > 0
        return (
            documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
            .select("doc_id", "version", indexed_paragraphs)
            .withColumn("wording", F.col("part.wording"))
            .select("*", F.posexplode_outer(terms).alias("place", "term"))
            .join(F.broadcast(term_lookup), "term")
            .groupBy("doc_id", "version", "paragraph", "wording")
            .agg(
                F.sort_array(
                    F.collect_set(F.when(is_within_paragraph, F.col("number")))
                ).alias("numbers"),
                F.array_distinct(F.flatten(F.collect_set("templates"))).alias(
                    "templates"
                ),
                F.max(
                    F.when(~is_within_paragraph, F.struct("number", "templates"))
                ).alias("broken"),
            )
        )

    def _judge(self, candidates: DataFrame, min_similarity: float) -> DataFrame:
        prediction = evaluate_once(let(self._scores(F.col("numbers")), _top_prediction))
        family_templates = nested_literal(self.templates, "array<array<array<int>>>")[
            F.col("best.label")
        ]
        similarity = _similarity(F.col("numbers"), family_templates)
        return candidates.withColumn("best", prediction).select(
            *candidates.columns,
            nested_literal(FAMILIES, "array<string>")[F.col("best.label")].alias(
                "family"
            ),
            "best.probability",
            similarity.alias("similarity"),
            ((F.col("best.label") > 0) & (similarity >= min_similarity)).alias(
                "confirmed"
            ),
        )

    def _scores(self, term_ids: Column) -> Column:
        weights = nested_literal(self.weights, "array<array<double>>")
        return F.aggregate(
            term_ids,
            nested_literal(self.intercepts, "array<double>"),
            lambda scores, term_id: F.zip_with(
                scores, weights[term_id], lambda a, b: a + b
            ),
        )

    def calibrated(self, held_out: DataFrame) -> LicenseModel:
        """Return a copy with the temperature and `unknown` offset that minimize held-out log loss.

        `held_out` must have the columns `label`, `weight` and `numbers` (term ids).
        """
        grid = nested_literal(
            list(product(_TEMPERATURES, _UNKNOWN_OFFSETS)), "array<array<double>>"
        )
        params = F.col("setting")
        calibrated_scores = F.transform(
            "scores",
            lambda score, index: score / params[0]
            + (index == 0).cast("int") * params[1],
        )
        loss = let(
            calibrated_scores,
            lambda scores: _log_sum_exp(scores) - scores[F.col("label")],
        )
        temperature, offset = (
            held_out.select(
                "label", "weight", self._scores(F.col("numbers")).alias("scores")
            )
            .withColumn("setting", F.explode(grid))
            .groupBy("setting")
            .agg(F.round(F.sum(loss * F.col("weight")), 6).alias("loss"))
            .orderBy("loss", "setting")
            .first()["setting"]
        )
        intercepts = np.array(self.intercepts) / temperature
        intercepts[0] += offset
        weights = np.array(self.weights) / temperature
        return replace(self, intercepts=intercepts.tolist(), weights=weights.tolist())


def fit_licenses(
    documents: DataFrame, max_background: int = 200, separator: str = "\n"
) -> LicenseModel:
    """Train on the notices, using at most `max_background` documents as negative examples.

    Background paragraphs that resemble a template are excluded. `documents` may be empty.
    """
    spark = documents.sparkSession
    templates = _extract_template_terms(spark)
    synthetic_examples = _generate_synthetic_examples(spark)
    terms = (
        synthetic_examples.filter("copy = 0")
        .select(F.explode("terms"))
        .distinct()
        .collect()
    )
    vocabulary = sorted(term for (term,) in terms if _is_informative(term))
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
    vocabulary_array = nested_literal(vocabulary, "array<string>")

    sample = bounded_sample(
        documents.select("doc_id", "text"), F.col("text"), max_background
    )
    all_templates = F.flatten(nested_literal(templates, "array<array<array<string>>>"))
    background = (
        _split_paragraphs(sample, separator)
        .select("text", evaluate_once(_unigrams_and_bigrams()).alias("terms"))
        .filter(_similarity(F.col("terms"), all_templates) < 0.6)
        .withColumns({"label": F.lit(0), "copy": F.lit(1)})
    )
    is_held_out = KeyedRandom(F.struct("text", "copy"), "licenses").chance(
        "held out", _HOLDOUT_FRACTION
    )
    examples = materialize(
        synthetic_examples.unionByName(background)
        .groupBy(
            "label",
            F.sort_array(F.array_intersect("terms", vocabulary_array)).alias("terms"),
            (is_held_out & (F.col("copy") > 0)).alias("is_held_out"),
        )
        .agg(F.count("*").alias("weight"))
        .repartition(1)
        .sortWithinPartitions("label", "terms", "is_held_out")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY,
        standardization=False,
        maxIter=1000,
        tol=1e-4,
    ).fit(vectorizer.transform(examples.filter("NOT is_held_out")))
    model = LicenseModel(
        vocabulary,
        lr_model.interceptVector.toArray().tolist(),
        lr_model.coefficientMatrix.toArray().T.tolist(),
        [
            [[term_to_id[term] for term in terms] for terms in family]
            for family in templates
        ],
        _index_template_bigrams(spark),
    )
    term_ids = F.transform(
        "terms", lambda term: (F.array_position(vocabulary_array, term) - 1).cast("int")
    )
    return model.calibrated(
        examples.filter("is_held_out").withColumn("numbers", term_ids)
    )


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _build_labelled_df(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    rows = [{"label": FAMILIES.index(family), "text": text} for family, text in texts]
    return _single_row_df(spark).select(
        F.inline(nested_literal(rows, "array<struct<label:int,text:string>>"))
    )


def _flatten_templates(
    texts_by_family: dict[str, tuple[str, ...]],
) -> list[tuple[str, str]]:
    return [
        (family, text) for family, texts in texts_by_family.items() for text in texts
    ]


def _extract_template_terms(spark: SparkSession) -> list[list[list[str]]]:
    """Return the informative terms of each license name and excerpt, grouped by family."""
    template_texts = _build_labelled_df(
        spark,
        _flatten_templates(notices.LICENSE_NAMES)
        + _flatten_templates(notices.LICENSE_EXCERPTS),
    )
    templates = [[] for _ in FAMILIES]
    for label, terms in template_texts.select(
        "label", F.array_distinct(_unigrams_and_bigrams())
    ).collect():
        templates[label].append([term for term in terms if _is_informative(term)])
    return templates


def _index_template_bigrams(spark: SparkSession) -> dict[str, list[int]]:
    template_texts = _build_labelled_df(
        spark,
        _flatten_templates(notices.LICENSE_NAMES)
        + _flatten_templates(notices.LICENSE_EXCERPTS),
    )
    template_bigrams = F.filter(
        F.array_distinct(_unigrams_and_bigrams()), lambda term: term.contains(" ")
    )
    bigram_index = {}
    for template_id, (bigrams,) in enumerate(
        template_texts.select(template_bigrams).collect()
    ):
        for bigram in bigrams:
            bigram_index.setdefault(bigram, []).append(template_id)
    return bigram_index


def _generate_synthetic_examples(spark: SparkSession) -> DataFrame:
    """Generate `terms` for clean and noisy copies of every notice and negative example."""
    names = _flatten_templates(
        {**notices.LICENSE_NAMES, UNKNOWN: notices.UNKNOWN_LICENSE_NAMES}
    )
    formatted_notices = [
        (family, fmt.format(name))
        for family, name in names
        for fmt in notices.NOTICE_FORMATS
    ]
    sentences = _flatten_templates(
        {**notices.LICENSE_EXCERPTS, UNKNOWN: notices.HARD_NEGATIVES}
    )
    copies = _build_labelled_df(spark, formatted_notices).withColumn(
        "copies", F.lit(_COPIES_PER_EXAMPLE)
    )
    copies = copies.union(
        _build_labelled_df(spark, sentences).withColumn(
            "copies", F.lit(_COPIES_PER_EXAMPLE * len(notices.NOTICE_FORMATS))
        )
    ).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))

    def should_keep_word(_: Column, index: Column) -> Column:
        is_dropped = KeyedRandom(F.struct("text", "copy", index), "licenses").chance(
            "damage", _NOISE_RATE
        )
        return (F.col("copy") == 0) | ~is_dropped

    terms = _unigrams_and_bigrams(F.filter(_tokenize(), should_keep_word))
    return copies.select("label", "text", "copy", terms.alias("terms"))


def _is_informative(term: str) -> bool:
    return not all(
        word in notices.STOP_WORDS or word.isdigit() for word in term.split()
    )


def _split_paragraphs(documents: DataFrame, separator: str) -> DataFrame:
    paragraphs = F.posexplode_outer(F.split("text", separator)).alias(
        "paragraph", "text"
    )
    return documents.select("doc_id", paragraphs).dropna(subset="text")


def _merge_wrapped_lines(lines: DataFrame) -> DataFrame:
    """Merge the term ids (`numbers`) of consecutive lines with bigrams from the same template."""
    line_number = F.col("paragraph")
    doc_keys = ["doc_id", "version"]
    template_matches = lines.select(
        *doc_keys, line_number, F.explode("templates").alias("template")
    ).union(lines.select(*doc_keys, line_number - 1, F.explode("broken.templates")))
    span_id = line_number - F.dense_rank().over(
        Window.partitionBy(*doc_keys, "template").orderBy(line_number)
    )
    span_lines = (
        template_matches.withColumn("run", span_id)
        .groupBy(*doc_keys, "template", "run")
        .agg(
            F.min(line_number).alias("first"),
            F.max(line_number).alias("last_paragraph"),
        )
        .filter("first < last_paragraph")
        .select(*doc_keys, "first", "last_paragraph")
        .distinct()
        .withColumn("paragraph", F.explode(F.sequence("first", "last_paragraph")))
    )
    term_ids = F.array_append(
        "numbers", F.when(line_number > F.col("first"), F.col("broken.number"))
    )
    return (
        lookup_join(span_lines, lines, [*doc_keys, "paragraph"], "inner")
        .withColumn("number", F.explode(term_ids))
        .groupBy(*doc_keys, F.col("first").alias("paragraph"), "last_paragraph")
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def _drop_overlapping_notices(confirmed_notices: DataFrame) -> DataFrame:
    """Keep multi-line spans that overlap no single-line notice or earlier span of their family."""
    start = F.col("paragraph")
    end = F.col("last_paragraph")
    family_window = Window.partitionBy("doc_id", "version", "family")
    preceding_window = family_window.orderBy(start, end).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_single_line = F.min(F.when(start == end, start)).over(
        family_window.orderBy(start.desc())
    )
    has_overlap = (F.max(end).over(preceding_window) >= start) | (
        next_single_line <= end
    )
    return (
        confirmed_notices.withColumn("is_known", has_overlap)
        .filter("is_known IS NOT TRUE")
        .drop("is_known")
    )


def _tokenize(text: Column | str = "text") -> Column:
    normalized_text = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(normalized_text, _WORD_BREAK), "")


def _unigrams_and_bigrams(words: Column | None = None) -> Column:
    """Return the unigrams and bigrams of `words`, which defaults to the tokenized `text` column."""

    def with_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        bigrams = F.transform(
            next_words,
            lambda next_word, index: F.concat_ws(" ", words[index], next_word),
        )
        return F.concat(words, bigrams)

    return let(_tokenize() if words is None else words, with_bigrams)


def _similarity(terms: Column, templates: Column) -> Column:
    overlap_ratios = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(template, terms)) / F.size(template),
    )
    return F.coalesce(F.array_max(overlap_ratios), F.lit(0.0))


def _log_sum_exp(scores: Column) -> Column:
    def shifted_log_sum_exp(max_score: Column) -> Column:
        return max_score + F.log(
            F.aggregate(
                scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        )

    return let(F.array_max(scores), shifted_log_sum_exp)


def _top_prediction(scores: Column) -> Column:
    max_score = F.array_max(scores)
    label = (F.array_position(scores, max_score) - 1).cast("int")
    return named_struct(
        label=label, probability=F.exp(max_score - _log_sum_exp(scores))
    )
