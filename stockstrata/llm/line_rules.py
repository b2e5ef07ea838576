"""Line-level cleaning: remove non-prose lines, then drop documents with too much text removed.

Filtering lines before documents keeps an article that comes with a menu and a cookie notice, while
still rejecting a page that is mostly boilerplate. The rules are built-in expressions and need no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import corpus
from stockstrata.llm.text_measures import MEASURES, SYMBOLS, text_measures

LineRule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_RATIO = 0.3

# Navigation labels, matched against whole lines, in English, German, French and Spanish.
NAVIGATION_LABELS = (
    "home|menu|search|next|next page|previous|previous page|back|back to top|read more|share"
    "|share this|log in|sign in|sign up|skip to content|skip to main content|contact us|about us"
    "|startseite|weiter|zurück|weiterlesen|anmelden|accueil|suivant|précédent|lire la suite"
    "|inicio|siguiente|anterior|leer más|iniciar sesión"
)
# Phrases found in legal and technical notices, in the same languages.
NOTICE_PHRASES = (
    "all rights reserved|licensed under|terms of use|terms of service|privacy policy"
    "|cookie policy|uses cookies|use cookies|enable javascript|subscribe to our|lorem ipsum"
    "|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés|mentions légales"
    "|todos los derechos reservados|política de privacidad"
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = r"[|•·›»]"
_NOTICE_PATTERN = rf"©|(?<!\p{{L}})(?:{NOTICE_PHRASES})(?!\p{{L}})"
_MAX_LABEL_LENGTH = 30
_MAX_NOTICE_LENGTH = 200


def _lacks_terminal_punctuation(line: Column) -> Column:
    return ~line.rlike(_SENTENCE_END_PATTERN)


def _has_high_symbol_ratio(line: Column) -> Column:
    return _count_matches(line, f"[{SYMBOLS}]") * 10 > F.length(line)


def _has_excessive_caps_or_punctuation(line: Column) -> Column:
    mostly_uppercase = _count_matches(line, r"\p{Lu}") * 2 > F.greatest(
        F.length(line), F.lit(20)
    )
    return mostly_uppercase | (_count_matches(line, r"[!?]{2,}") >= 3)


def _is_navigation_menu(line: Column) -> Column:
    n_entries = _count_matches(line, _MENU_SEPARATOR_PATTERN) + 1
    return n_entries >= F.greatest(F.length(line) / _MAX_LABEL_LENGTH, F.lit(3))


def _is_navigation_label(line: Column) -> Column:
    return _is_short_match(line, _MAX_LABEL_LENGTH, rf"^\W*(?:{NAVIGATION_LABELS})\W*$")


def _is_boilerplate_notice(line: Column) -> Column:
    return _is_short_match(line, _MAX_NOTICE_LENGTH, _NOTICE_PATTERN)


RULES: Mapping[str, LineRule] = {
    "navigation_menu": _is_navigation_menu,
    "navigation_label": _is_navigation_label,
    "boilerplate_notice": _is_boilerplate_notice,
    "punctuation_symbols": _has_high_symbol_ratio,
    "punctuation_shouting": _has_excessive_caps_or_punctuation,
    "punctuation_missing": _lacks_terminal_punctuation,
}


def evaluate_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = RULES,
    max_removed_ratio: float = MAX_REMOVED_RATIO,
) -> DataFrame:
    """Add text metrics, the cleaned text and pass/fail flags to each document.

    The new columns are those of ``text_measures``; ``cleaned_text``; ``removed_lines``, each with
    its zero-based index and the first rule it failed; ``lost_share``, the fraction of characters
    removed, excluding newlines; ``base_failed``, true if the original text has under ``MIN_WORDS``
    words or over ``MAX_REPEATED_PERCENT`` of them in repeated runs; and ``kept``, true if it passes
    those checks and ``lost_share`` is at most ``max_removed_ratio``. A value exactly at its
    threshold passes.

    Every row is returned and evaluated independently on its full text. Blank lines are preserved.
    A null or empty text has nothing removed, and is rejected for having no words.
    """
    with_metrics = corpus.with_struct_fields(docs, text_measures("text"))
    cleaned = corpus.with_struct_fields(
        with_metrics, _apply_line_rules(corpus.or_empty("text"), rules)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    passed = ~base_failed & (F.col("lost_share") <= max_removed_ratio)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passed})


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = RULES,
    max_removed_ratio: float = MAX_REMOVED_RATIO,
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with cleaned text and no added columns."""
    evaluated = evaluate_documents(
        docs.select(F.struct("*").alias("row"), "text"), rules, max_removed_ratio
    )
    return corpus.unpack_with_text(evaluated.where("kept"), F.col("cleaned_text"))


def line_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's metrics, pass/fail flags, and how much text the line rules remove."""
    docs = corpus.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    result_columns = "base_failed", "kept", n_removed, "lost_share"
    return evaluate_documents(docs).select("doc_id", *MEASURES, *result_columns)


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def evaluate_line(line: Column, index: Column) -> Column:
        failed_rule = F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
        for name, predicate in rules.items():
            failed_rule = failed_rule.when(predicate(line), name)
        return F.struct(
            index.alias("line"), failed_rule.alias("rule"), line.alias("text")
        )

    def summarize_lines(lines: Column) -> Column:
        retained = F.filter(lines, lambda line: line["rule"].isNull())
        removed = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_chars, total_chars = (
            F.length(F.array_join(subset["text"], "")) for subset in (removed, lines)
        )
        return F.struct(
            F.array_join(retained["text"], "\n").alias("cleaned_text"),
            F.transform(removed, lambda line: line.dropFields("text")).alias(
                "removed_lines"
            ),
            (removed_chars / F.greatest(total_chars, F.lit(1))).alias("lost_share"),
        )

    return corpus.evaluate_once(
        F.transform(F.split(text, "\n"), evaluate_line), summarize_lines
    )


def _count_matches(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)).cast("long")


def _is_short_match(line: Column, max_length: int, pattern: str) -> Column:
    return (F.length(line) <= max_length) & line.rlike(f"(?iu){pattern}")
