"""Score text quality with a small set of interpretable rules over text statistics.

Both the statistics and the rules are column expressions, so scoring is a single JVM-only scan with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    size,
    split,
    struct,
)

from tillhouse.functions.columns import with_pushdown_barrier, unique_column_name
from tillhouse.llm.batches import text_or_empty
from tillhouse.llm.rule_ensemble import RuleEnsemble
from tillhouse.llm.training import MAX_TRAINING_ROWS, sample_labelled_texts

# Regex character classes, without the enclosing brackets.
_LOWERCASE_AND_SPACE_CHARS = r"a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}"
_UPPERCASE_CHARS = r"\p{Lu}\p{Lt}"
_DIGIT_CHARS = r"\p{N}"
_PUNCTUATION_CHARS = ".,;:、。，"


@dataclass(frozen=True)
class QualityClassifier:
    """Rule-based classifier over the features from `with_text_statistics`. Print `rules` to inspect the model."""

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
        **options,
    ) -> "QualityClassifier":
        """Train on the full text of at most `max_rows` labelled documents; see `sample_labelled_texts`.

        The statistics are collected to the driver, but the text is not. `options` are passed to `RuleEnsemble.fit`.
        """
        sample = with_text_statistics(
            sample_labelled_texts(docs, labels, max_rows, seed), "statistics"
        )
        table = sample.select("doc_id", "label", "statistics.*").toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        features = {name: table[name].to_numpy() for name in table.column_names[2:]}
        return cls(
            RuleEnsemble.fit(features, table["label"].to_numpy(), seed=seed, **options)
        )

    def with_score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each row's full `text` is high quality.

        The score depends only on the text. Null text is scored as an empty string, whose statistics are all 0.
        """
        stats_col = unique_column_name(docs, "statistics")
        scored = with_text_statistics(docs, stats_col).withColumn(
            output_col, self.rules.probability(col(stats_col))
        )
        return scored.drop(stats_col)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least `min_score`, leaving their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.with_score(docs, score_col)
            .filter(col(score_col) >= min_score)
            .drop(score_col)
        )


def with_text_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of language-agnostic statistics for `text`: length, repetition and character class ratios."""
    text = text_or_empty("text")
    temp_cols = {
        unique_column_name(docs, "words"): array_remove(split(text, r"\s"), ""),
        unique_column_name(docs, "lines"): array_remove(split(text, "\n"), ""),
        # Prose is mostly lowercase and whitespace, so strip those and count character classes in the short remainder.
        unique_column_name(docs, "marks"): regexp_replace(
            text, f"[{_LOWERCASE_AND_SPACE_CHARS}]+", ""
        ),
    }
    words, lines, stripped_text = map(col, temp_cols)
    n_chars = length(text)
    n_words = size(words)
    n_lines = size(lines)

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_chars_excluding(char_class: str) -> Column:
        return length(regexp_replace(stripped_text, f"[{char_class}]+", ""))

    n_symbols = count_chars_excluding(
        _UPPERCASE_CHARS + _DIGIT_CHARS + _PUNCTUATION_CHARS
    )
    n_distinct_words = size(array_distinct(words))
    stats = {
        "words": n_words.cast("double"),
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "repeated_word_share": ratio(n_words - n_distinct_words, n_words),
        # Unlike `repeated_word_share`, this barely increases with text length (Herdan's law).
        "vocabulary_deficit": ratio(
            log1p(n_words) - log1p(n_distinct_words), log1p(n_words)
        ),
        "repeated_line_share": ratio(n_lines - size(array_distinct(lines)), n_lines),
        "capital_share": ratio(count_chars_excluding(f"^{_UPPERCASE_CHARS}"), n_chars),
        "digit_share": ratio(count_chars_excluding(f"^{_DIGIT_CHARS}"), n_chars),
        "symbol_share": ratio(n_symbols, n_chars),
        "symbols_per_word": ratio(n_symbols, n_words),
        "stops_per_word": ratio(
            count_chars_excluding(f"^{_PUNCTUATION_CHARS}"), n_words
        ),
    }
    with_stats = docs.withColumns(temp_cols).withColumn(
        output_col, struct(*[v.alias(k) for k, v in stats.items()])
    )
    return with_pushdown_barrier(with_stats.drop(*temp_cols), output_col)
