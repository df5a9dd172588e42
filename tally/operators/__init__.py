"""DataFrame operators: each takes and returns a DataFrame and never collects rows."""

from tally.operators.columns import drop_ignoring_case
from tally.operators.generate import bucketed_uniform, with_random
from tally.operators.order import sort_by_count, with_position
from tally.operators.records import corrupt_by_file, corruption_counts, parse_json_lines
from tally.operators.reuse import cached
from tally.operators.words import at_least, tokens, top_terms, weigh_terms, without_stopwords, word_counts

__all__ = [
    "at_least",
    "bucketed_uniform",
    "cached",
    "corrupt_by_file",
    "corruption_counts",
    "drop_ignoring_case",
    "parse_json_lines",
    "sort_by_count",
    "tokens",
    "top_terms",
    "weigh_terms",
    "with_position",
    "with_random",
    "without_stopwords",
    "word_counts",
]
