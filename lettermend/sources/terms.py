"""Error types and phrases used to classify failed messages for routing."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class ErrorTerms:
    """Uppercase error types and lowercase phrases, grouped by error class."""

    types: dict[str, list[str]]
    phrases: dict[str, list[str]]

    @classmethod
    def from_rows(cls, rows: Iterable[tuple[str, str, str]]) -> "ErrorTerms":
        """Build the term lookups from rows of the ``error_terms`` table."""
        by_kind = defaultdict(dict)
        for term, term_kind, term_class in sorted(rows):
            by_kind[term_kind].setdefault(term_class, []).append(term)
        return cls(types=by_kind["type"], phrases=by_kind["phrase"])

    @property
    def class_by_type(self) -> dict[str, str]:
        """A mapping from each known error type to its error class."""
        return {
            term: term_class
            for term_class, terms in self.types.items()
            for term in terms
        }

    def phrases_of(self, *classes: str) -> list[str]:
        """Return the phrases for the given error classes."""
        return [
            phrase
            for term_class in classes
            for phrase in self.phrases.get(term_class, ())
        ]
