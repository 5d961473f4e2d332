"""Text quality from rules that vote or abstain, weighted by how right each of them proves.

No labels are needed. Rules that agree with the others more often than chance are taken to be
accurate: expectation-maximisation finds, for good and for bad texts, how often each rule
votes either way. The votes of a text then give the probability that it is good, so one
failed rule does not throw out a text that the others find good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.units import NOT_SPACE, Block, blocks, covered, grams, mix, words
from telemark.session import Scratch

#: Fewer words than these fail a text, whatever the rules say.
LEAST_WORDS = 50
#: So does a larger share of words (in percent) inside repeated runs of three words.
MOST_REPEATED = 50
#: Rounds of expectation-maximisation; it stops before once estimates settle.
ROUNDS = 200

GOOD, ABSTAIN, BAD = 1, 0, -1


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


SYMBOLS = _bytes(*b"#*$%&|<>")
CHARACTERS = ~_bytes(*range(0x80, 0xC0))
CAPITALS, SMALL = _bytes(*range(0x41, 0x5B)), _bytes(*range(0x61, 0x7B))
LETTERS = CAPITALS | SMALL | _bytes(*range(0x80, 0x100))
SHOUTS = _bytes(*b"!?")
LINE = ~_bytes(0x0A)
ENDS = _bytes(*b".!?:;\"'")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts", "n_capital_words", "n_letter_words", "n_marked_words", "n_letters", "n_ended_lines"]


def _measure(block: Block) -> np.ndarray:
    """One row of measures for each text of a block."""
    found = words(block, NOT_SPACE)
    text = np.repeat(np.arange(block.rows), np.diff(found.offsets))
    inside = NOT_SPACE[block.data]
    before = lambda mark: np.append(0, np.cumsum(mark))
    each_text = lambda mark: np.diff(before(mark)[block.offsets])
    each_word = lambda kind: (lambda total: total[found.end] - total[found.start])(before(kind[block.data]))
    in_text = lambda mark: np.diff(before(mark)[found.offsets])

    # Words in runs of three that the same text holds again.
    run = grams(found.code, 3)
    whole = np.flatnonzero(text[: len(run)] == text[2:])
    _, which, times = np.unique(mix(run[whole] + text[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = whole[times[which] > 1]
    repeated = covered(len(text), again, again + 3)

    # Lines with a word; equal ones have equal fingerprints.
    lines = words(block, LINE)
    total = before(inside)
    filled = np.flatnonzero(total[lines.end] > total[lines.start])
    owner = np.repeat(np.arange(block.rows), np.diff(lines.offsets))[filled]
    _, first = np.unique(mix(lines.code[filled] + owner.astype(np.uint64)), return_index=True)
    per_line = lambda rows: np.bincount(owner[rows], minlength=block.rows)
    every = np.arange(len(filled))
    # The last character of a line that is no space is where its count of such characters is complete.
    last = np.searchsorted(total, total[lines.end[filled]]) - 1

    capitals, small = each_word(CAPITALS), each_word(SMALL)
    return np.column_stack([
        np.diff(found.offsets), each_text(inside & CHARACTERS[block.data]), each_text(SYMBOLS[block.data]),
        per_line(every) - per_line(first), in_text(repeated), per_line(every), each_text(SHOUTS[block.data]),
        in_text((capitals > 1) & (small == 0)), in_text(each_word(LETTERS) > 0), in_text(each_word(SYMBOLS) > 0),
        each_text((LETTERS & CHARACTERS)[block.data]), per_line(ENDS[block.data[last]]) if len(filled) else np.zeros(block.rows, int),
    ])


def text_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, characters, signs, lines and repeats over each whole text; null is an empty text."""
    rows = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *map(_measure, blocks(texts))])
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.astype(np.int64)], MEASURES)


def _vote(share: Column, good: float, bad: float) -> Column:
    """Good up to one share, bad from another on, and no vote between them or where there is no share."""
    return F.when(share <= good, GOOD).when(share >= bad, BAD).otherwise(ABSTAIN)


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def quality_rules() -> dict[str, Column]:
    """What each rule says of a text, from its measures."""
    length = _share("word_chars", "n_words")
    return {
        "few signs": _vote(_share("n_symbols", "n_words"), 0.02, 0.1),
        "words of usual length": F.when(length.between(3.5, 8), GOOD).when((length < 2.5) | (length > 12), BAD).otherwise(ABSTAIN),
        "lines differ": F.when(F.col("n_lines") > 3, _vote(_share("n_dup_lines", "n_lines"), 0.05, 0.2)).otherwise(ABSTAIN),
        "runs of words differ": _vote(_share("n_repeat_words", "n_words"), 0.05, 0.25),
        "no shouting": _vote(_share("n_shouts", "n_words"), 0.05, 0.25),
        "few words in capitals": _vote(_share("n_capital_words", "n_words"), 0.05, 0.25),
        "words have letters": _vote(1 - _share("n_letter_words", "n_words"), 0.03, 0.15),
        "letters more than signs": _vote(1 - _share("n_letters", "word_chars"), 0.06, 0.15),
        "words without signs": _vote(_share("n_marked_words", "n_words"), 0.02, 0.1),
        "lines end as sentences": _vote(1 - _share("n_ended_lines", "n_lines"), 0.2, 0.7),
    }


@dataclass
class Accuracies:
    """Share of good texts, and how often each rule votes bad, abstains and votes good on bad and on good texts."""

    good: float
    votes: np.ndarray  # class (bad, good), rule, vote (bad, abstain, good)

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Start and steps of a text's log-odds: a step for each rule and vote."""
        return float(np.log(self.good) - np.log1p(-self.good)), np.log(self.votes[1]) - np.log(self.votes[0])


def fit_accuracies(votes: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS) -> Accuracies:
    """Expectation-maximisation over patterns of votes (one row each) and the number of texts with each pattern.

    It starts from the belief that rules are better than chance, and that a vote against a
    text says more than one for it. The same belief counts as a few texts in every round, so
    that good and bad can't change places and a rule that always abstains has no weight.
    """
    chosen = np.stack([votes == vote for vote in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    belief = np.array([[0.5, 0.25, 0.25], [0.05, 0.25, 0.7]])[:, None, :].repeat(votes.shape[1], axis=1)
    found, good = Accuracies(0.5, belief), np.full(len(votes), np.nan)
    for _ in range(rounds):
        start, step = found.log_odds()
        new = 1 / (1 + np.exp(-np.clip(start + np.einsum("prv,rv->p", chosen, step), -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
        weight = np.stack([texts * (1 - good), texts * good])
        counts = np.einsum("cp,prv->crv", weight, chosen) + (2 + 0.001 * texts.sum()) * belief
        found = Accuracies(float((weight[1].sum() + 1) / (texts.sum() + 2)), counts / counts.sum(axis=2, keepdims=True))
    return found


def voted_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """Quality of every text: its id, the measures, ``base_failed``, ``votes``, ``quality`` and ``kept``.

    ``quality`` is the probability that the text is good, given the votes of all rules (in
    the order of ``quality_rules``); ``kept`` texts have 0.5 or more and did not fail for
    size or repeats. A null or empty text has no words and fails; repeated rows and ids
    give a row each; an empty table gives an empty result.

    Texts are read once. Only the number of texts with each pattern of votes, of which 10
    rules have no more than 3**10, goes to the driver.
    """
    rules = quality_rules() if rules is None else rules
    measures = F.arrow_udf(text_measures, "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">")
    measured = docs.select(F.col(id_col), measures(text_col).alias("m")).select(id_col, "m.*") \
        .withColumn("votes", F.array(*[rule.cast("int") for rule in rules.values()]))
    measured = Scratch(docs.sparkSession, "votes").table(measured)
    patterns = measured.groupBy("votes").count().collect()
    start, step = fit_accuracies(np.array([row.votes for row in patterns], int).reshape(-1, len(rules)), np.array([row["count"] for row in patterns], float)).log_odds()
    odds = sum((F.element_at(F.array(*map(F.lit, each.tolist())), F.col("votes")[k] + 2) for k, each in enumerate(step)), F.lit(start))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
