"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickback.llm.textblocks import WHITE_SPACE, RangeHashes, TextBlock, mixed, text_blocks

SPACES = WHITE_SPACE.decode()
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5
# Phrases of page furniture, looked for in lower-cased lines of few words.
BOILERPLATE = re.compile(
    r"(?<!\w)(?:"
    r"(?:we|(?:this|our) (?:web)?site) uses? cookies|cookies? (?:policy|settings|preferences|notice|consent)"
    r"|(?:accept|reject|allow|manage) (?:all cookies|all|cookies)|privacy (?:policy|notice)|terms (?:of (?:use|service)|(?:and|&) conditions)"
    r"|(?:copyright )?(?:©|\(c\)) ?\d{4}(?: ?[-–] ?\d{4})?|all rights reserved"
    r"|(?:please )?(?:enable|turn on) javascript|javascript is (?:disabled|required|not enabled)|requires javascript"
    r"|subscribe(?: now| today)?(?: to (?:our|the) (?:newsletter|channel|mailing list))?"
    r"|(?:please )?(?:sign (?:in|up)|log ?in)(?: or (?:sign up|register))?"
    r"(?: (?:to (?:continue|comment|reply|your account)|with (?:google|facebook|email)))?"
    r"|click here(?: (?:to|for) (?:\w+ )?\w+)?|read more|share (?:this|on)(?: (?:page|post|article|story|facebook|twitter|linkedin|whatsapp))?"
    r"|skip to (?:main )?content|back to top"
    r")(?!\w)"
)

_symbol = np.zeros(256, bool)
_symbol[list(SYMBOLS)] = True


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the two document verdicts."""

    max_symbol_share: float = 0.1       # marks such as # * | ! per letter of a line
    max_separator_share: float = 0.2    # items set apart by | or > per word: navigation
    max_capital_share: float = 0.7      # capitals among the letters of a line with over 3 words
    max_boilerplate_words: int = 12
    max_boilerplate_share: float = 0.5  # characters of a line in phrases of page furniture
    min_distinct_share: float = 0.3     # distinct words among those of a line with over 10 words
    max_lost_share: float = 0.5         # of a document's words, in removed lines
    min_words: int = 10
    max_repeat_percent: int = 20        # words inside phrases that the document repeats


_marks = re.compile(r"[#*$%&|<>!{}\\~^=]")


def line_fault(line: str, rules: LineRules) -> str | None:
    """Name of the first rule that a line with words breaks, or None."""
    words = line.split()
    letters = max(1, len(line) - len(words))
    if line.count("|") + line.count(" > ") + line.count("»") > rules.max_separator_share * len(words) and len(words) > 2:
        return "navigation"
    if len(_marks.findall(line)) > rules.max_symbol_share * letters and len(words) > 2:
        return "punctuation"
    if len(words) > 3 and sum(map(str.isupper, line)) > rules.max_capital_share * sum(map(str.isalpha, line)):
        return "capitals"
    if len(words) <= rules.max_boilerplate_words:
        plain = " ".join(words).lower()
        if sum(map(len, BOILERPLATE.findall(plain))) > rules.max_boilerplate_share * len(plain):
            return "boilerplate"
    if len(words) > 10 and len(set(words)) < rules.min_distinct_share * len(words):
        return "repetition"
    return None


def clean_lines(text: str, rules: LineRules) -> tuple[list[str], int, int, int]:
    """The lines that pass, words in the others, number of lines with words equal to an earlier one, all words."""
    kept, lost, repeats, total, seen = [], 0, 0, 0, set()
    for line in text.split("\n"):
        if not line.strip(SPACES):
            kept.append(line)
            continue
        n = len(line.encode().split())
        total += n
        repeats += line in seen
        seen.add(line)
        if line_fault(line, rules):
            lost += n
        else:
            kept.append(line)
    return kept, lost, repeats, total


def repeated_phrase_words(block: TextBlock) -> np.ndarray:
    """Words of each row that lie in five-word windows found twice or more in that row."""
    width, words = PHRASE_WORDS, len(block.word_start)
    covered = np.zeros(words + 1, np.int64)
    keys = RangeHashes(block.word_symbols()).windows(width)
    row = block.word_row
    inside = np.flatnonzero(row[:len(keys)] == row[width - 1:width - 1 + len(keys)])
    keys = mixed(keys[inside] + row[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = inside[repeated]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    sums = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return sums[block.first_word[1:]] - sums[block.first_word[:-1]]


MEASURES = {
    "n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(), "base_failed": T.BooleanType(), "kept": T.BooleanType(), "lost_words": T.LongType(),
    "clean_text": T.StringType(),
}


def clean_documents(docs: DataFrame, rules: LineRules | None = None, with_text: bool = True) -> DataFrame:
    """Add quality measures, the verdict `kept` and the text without its bad lines.

    Lines fail as navigation, for marks, capitals, boilerplate or repetition; lines equal to an earlier one are
    counted, but stay. A document is rejected if it has fewer than `min_words` words, repeats too many phrases, or loses more than
    `max_lost_share` of its words with the failed lines. Null and blank texts have no words and are rejected.
    Each row is judged alone, so repeated rows get the same verdict. Input columns named like a measure are
    replaced. Without `with_text`, `clean_text` is left out and so are the input texts.
    """
    rules = rules or LineRules()
    measures = {k: v for k, v in MEASURES.items() if with_text or k != "clean_text"}
    given = docs.drop(*MEASURES)
    carried = [f for f in given.schema if with_text or f.name != "text"]
    schema = T.StructType([*carried, *(T.StructField(k, v) for k, v in measures.items())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            n_words = np.diff(block.first_word)
            points = block.per_row((block.data & 0xC0) != 0x80)
            blanks = block.per_row(np.isin(block.data, list(WHITE_SPACE)))
            repeat = repeated_phrase_words(block)
            cleaned = [clean_lines(text or "", rules) for text in part.column("text").to_pylist()]
            lost = np.array([c[1] for c in cleaned], np.int64)
            failed = (n_words < rules.min_words) | (100 * repeat > rules.max_repeat_percent * n_words)
            found = {
                "n_words": n_words, "word_chars": points - blanks, "n_symbols": block.per_row(_symbol[block.data]),
                "n_dup_lines": np.array([c[2] for c in cleaned], np.int64), "n_repeat_words": repeat,
                "base_failed": failed, "kept": ~failed & (lost <= rules.max_lost_share * n_words), "lost_words": lost,
                "clean_text": ["\n".join(c[0]) for c in cleaned] if with_text else None,
            }
            columns = [part.column(f.name) for f in carried] + [pa.array(found[k]) for k in measures]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return given.mapInArrow(measure, schema)
