"""License detection using prioritized signature rules.

Text is tokenized into lowercase words, so line breaks, comment markers and punctuation are ignored.
The rules in `license_rules.txt` are regular expressions over those words, and a rule only runs on
texts that contain one of its keywords. When detections overlap, the stronger evidence takes precedence:
"not licensed under the MIT license" suppresses "MIT license", and "CC BY-NC 4.0" suppresses "CC BY".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    create_map,
    expr,
    lit,
    sort_array,
    transform,
)

from rankcast.llm.texts import column, batch_text_udf

# Confidence score for each evidence type, listed from highest to lowest priority.
EVIDENCE_WEIGHTS = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.85,
    "name": 0.7,
    "family": 0.5,
    "hint": 0.3,
}

_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_DETECTION_SCHEMA = "label: string, evidence: string, rule: int, first_word: bigint, end_word: bigint, suppressed: boolean"


@dataclass(frozen=True)
class Rule:
    """A license signature: a regex `pattern` over space-joined words. Every match must contain one of `keywords`."""

    label: str
    evidence: str
    keywords: tuple[str, ...]
    pattern: str


class _Detection(NamedTuple):
    rule: int
    first_word: int
    end_word: int


def parse_rules(source: str) -> list[Rule]:
    """Parse rules in the format documented in `license_rules.txt`."""
    rules, macros, evidence = [], {}, None
    for line in filter(
        None, (line.strip() for line in source.splitlines() if not line.startswith("#"))
    ):
        line = re.sub(r"<(\w+)>", lambda match: f"(?:{macros[match[1]]})", line)
        if line.startswith("["):
            evidence = line.strip("[]")
            if evidence not in EVIDENCE_WEIGHTS:
                raise ValueError(f"unknown kind of evidence: {evidence}")
        elif evidence is None:
            name, expansion = line.split(" = ", 1)
            macros[name] = expansion
        else:
            label, keywords, pattern = line.split(None, 2)
            rules.append(Rule(label, evidence, tuple(keywords.split(",")), pattern))
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the package."""
    return parse_rules(
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules, self.compiled = rules, {}
        self.priorities = [
            list(EVIDENCE_WEIGHTS).index(rule.evidence) for rule in rules
        ]
        self.gates: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gates[keyword.encode()].append(rule_id)
        self.keywords = frozenset(self.gates)

    def _detect(self, rule_id: int, text: bytes) -> Iterator[_Detection]:
        if rule_id not in self.compiled:
            self.compiled[rule_id] = re.compile(
                rb" (?:%b)(?= )" % self.rules[rule_id].pattern.encode()
            )
        word_index = pos = 0
        for match in self.compiled[rule_id].finditer(text):
            word_index = word_index + text.count(b" ", pos, match.start())
            pos = match.start()
            yield _Detection(rule_id, word_index, word_index + match[0].count(b" "))

    def _standing(self, detections: list[_Detection], n_words: int) -> set[_Detection]:
        """Resolve overlaps and return the detections that are not suppressed.

        Detections contained in a longer one are dropped first. Remaining overlaps are resolved by
        highest priority, then longest span, then earliest rule.
        """
        outermost, max_end = [], 0
        for det in sorted(
            detections,
            key=lambda d: (d.first_word, -d.end_word, self.priorities[d.rule], d.rule),
        ):
            if det.end_word > max_end:
                outermost.append(det)
                max_end = det.end_word
        unsuppressed, covered = set(), bytearray(n_words)
        for det in sorted(
            outermost,
            key=lambda d: (self.priorities[d.rule], d.first_word - d.end_word, d),
        ):
            if not any(covered[det.first_word : det.end_word]):
                covered[det.first_word : det.end_word] = b"\1" * (
                    det.end_word - det.first_word
                )
                unsuppressed.add(det)
        return unsuppressed

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.lower().translate(_SEPARATORS).split()
        candidate_rules = {
            rule_id
            for keyword in self.keywords.intersection(words)
            for rule_id in self.gates[keyword]
        }
        if not candidate_rules:
            return len(words), []
        normalized = b" %b " % b" ".join(words)
        detections = [
            det
            for rule_id in candidate_rules
            for det in self._detect(rule_id, normalized)
        ]
        unsuppressed = self._standing(detections, len(words))
        return len(words), [
            (
                self.rules[det.rule].label,
                self.rules[det.rule].evidence,
                *det,
                det not in unsuppressed,
            )
            for det in sorted(detections, key=lambda d: (d.first_word, d.rule))
        ]


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, all `detections`, the resolved `labels` and a `score` for each input row.

    Each detection has its rule index, `label`, `evidence` type, word range [`first_word`, `end_word`)
    and a `suppressed` flag. `labels` holds the sorted, distinct labels of the unsuppressed detections,
    excluding denials, and `score` is their highest confidence. Words are runs of ASCII letters, ASCII
    digits and non-ASCII characters; only A to Z are lowercased.

    Null or empty text yields no words, no labels and a score of 0. Duplicate rows and null ids are preserved.
    """
    rules = load_default_rules() if rules is None else list(rules)

    def make_scan_fn():
        scanner = _LicenseScanner(rules)
        return lambda texts: list(map(scanner.scan, texts))

    scan_udf = batch_text_udf(
        make_scan_fn,
        f"struct<n_words: bigint, detections: array<struct<{_DETECTION_SCHEMA}>>>",
    )
    scanned = docs.select(
        column(id_column), scan_udf(text_column).alias("found")
    ).select(column(id_column), "found.*")
    resolved = expr(
        "filter(detections, one -> NOT one.suppressed AND one.evidence != 'denial')"
    )
    confidence_map = create_map(
        *(lit(item) for pair in EVIDENCE_WEIGHTS.items() for item in pair)
    )
    max_confidence = array_max(
        transform(resolved["evidence"], lambda evidence: confidence_map[evidence])
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct(resolved["label"])),
            "score": coalesce(max_confidence, lit(0.0)),
        }
    )
