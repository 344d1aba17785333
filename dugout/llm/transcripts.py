"""Chat transcripts: a hidden Markov model finds who speaks, then turns are written in one form.

The states are the first and the further lines of a turn of each role. A line
shows a speaker marker (or none), a length class and whether it asks. The
probabilities are counted on labelled transcripts, and Viterbi's best path gives
each line's state.

Lines are sorted into ranges over all tasks, so a very long transcript is spread
like any other. Each task reduces the piece of a transcript that crosses its
border to a 6 by 6 matrix of best scores; from these few matrices the states at
the borders are known, and each task then finds its own best path between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
FIT_ROWS = 100_000
"""At most so many labelled messages (the first by a hash) fit the model."""
_MARKER = re.compile(r"\s*(?:[#>*\[<|]+\s*)*([A-Za-z]{1,20})\s*(?:[\]|>*]+\s*:?|:)\s*")
_MARKERS = {
    "system": 1, "instructions": 1, "context": 1,
    "user": 2, "human": 2, "q": 2, "question": 2, "customer": 2, "me": 2,
    "assistant": 3, "ai": 3, "bot": 3, "a": 3, "answer": 3, "agent": 3, "model": 3,
}
_KINDS = (len(set(_MARKERS.values())) + 2, 4, 2)  # no marker, the known ones, an unknown name
_STATES = 2 * len(ROLES)


def _observe(line: str) -> tuple[int, int]:
    """(observation number, length of the marker)."""
    found = _MARKER.match(line)
    marker = _MARKERS.get(found[1].lower(), _KINDS[0] - 1) if found else 0
    size = min(len(line) // 80, _KINDS[1] - 1)
    return (marker * _KINDS[1] + size) * _KINDS[2] + line.rstrip().endswith("?"), found.end() if found and marker < _KINDS[0] - 1 else 0


@dataclass
class SpeakerModel:
    """Log probabilities: step[from, to] and show[state, observation]."""

    step: np.ndarray
    show: np.ndarray


def fit_speakers(labelled: DataFrame) -> SpeakerModel:
    """Count the model on labelled messages: conv_id, part, role, text with its marker, if any.

    Rows without one of ROLES or a text are not used. The next role is read
    from the message with the next part number.
    """
    known = labelled.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull() & F.col("part").isNotNull())
    after = known.select("conv_id", (F.col("part") - 1).alias("part"), F.col("role").alias("next_role")).dropDuplicates(["conv_id", "part"])
    sample = known.join(after, ["conv_id", "part"], "left").select("role", "next_role", "text").orderBy(F.xxhash64("conv_id", "part", "text")).limit(FIT_ROWS)
    step = np.full((_STATES, _STATES), 1e-9)
    parts = np.full((_STATES, *_KINDS), 0.1)
    for row in sample.toLocalIterator():
        first = 2 * ROLES.index(row["role"])
        lines = row["text"].split("\n")
        for i, line in enumerate(lines):
            parts[first + (i > 0)][np.unravel_index(_observe(line)[0], _KINDS)] += 1
        step[first, first + 1] += len(lines) > 1
        step[first + 1, first + 1] += max(len(lines) - 2, 0)
        if row["next_role"]:
            step[first + (len(lines) > 1), 2 * ROLES.index(row["next_role"])] += 1
    for role in range(0, _STATES, 2):
        step[role : role + 2, [0, 2, 4]] += 0.01
        step[role : role + 2, role + 1] += 0.01
    return SpeakerModel(np.log(step / step.sum(axis=1, keepdims=True)), np.log(parts.reshape(_STATES, -1) / parts.sum(axis=(1, 2, 3))[:, None]))


def _start() -> np.ndarray:
    return np.where(np.arange(_STATES) % 2, -1e9, 0.0)


def best_path(model: SpeakerModel, seen: np.ndarray, before: int | None, last: int | None) -> np.ndarray:
    """The best state of each line, given the state before the first and of the last, where known."""
    score = (model.step[before] if before is not None else _start()) + model.show[:, seen[0]]
    back = np.zeros((len(seen), _STATES), np.int8)
    for i in range(1, len(seen)):
        ways = score[:, None] + model.step
        back[i] = ways.argmax(axis=0)
        score = ways.max(axis=0) + model.show[:, seen[i]]
    path = np.zeros(len(seen), np.int64)
    path[-1] = last if last is not None else score.argmax()
    for i in range(len(seen) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def span_scores(model: SpeakerModel, seen: np.ndarray) -> np.ndarray:
    """Best score from each state before the first line (or none, the last row) to each state of the last."""
    score = np.vstack((model.step, _start())) + model.show[:, seen[0]]
    for now in seen[1:]:
        score = (score[:, :, None] + model.step).max(axis=1) + model.show[:, now]
    return score


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, bool, bool, pd.DataFrame, list[list[str]]]]:
    """(conversation key, is the task's first, is its last, rows, lines by row)."""
    held = pd.concat(list(batches) or [pd.DataFrame(columns=["conversation"])], ignore_index=True)
    cuts = [0, *(np.flatnonzero(held["conversation"].to_numpy()[1:] != held["conversation"].to_numpy()[:-1]) + 1).tolist(), len(held)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            rows = held.iloc[begin:end]
            yield rows["conversation"].iloc[0], begin == 0, end == len(held), rows, [(t or "").split("\n") for t in rows["text"]]


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """(conv_id, part, turn, role, text, continues, rendered) of the turns in raw transcripts.

    transcripts: conv_id, part (the order of the pieces of a transcript), text;
    other columns are ignored. turn counts from 0 within a part; where a turn
    runs on from the part before, continues is true. text lacks the speaker
    marker; rendered adds the role in the canonical form. Parts without a conv_id
    form one transcript. Null and empty texts are one empty line. Repeated parts follow each other.
    """
    sc = transcripts.sparkSession.sparkContext
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation")
    order = [F.col("conversation"), F.col("part"), F.col("text")]
    rows = transcripts.select("conv_id", F.col("part").cast("long"), "text", key).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def reduce_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conversation, first, last, _, lines in _pieces(batches):
            if first or last:
                scores = span_scores(model, np.array([_observe(x)[0] for part in lines for x in part]))
                yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "conversation": conversation, "scores": [scores.ravel().tolist()]})

    borders = rows.mapInPandas(reduce_borders, "task int, conversation string, scores array<double>").orderBy("task").toPandas()
    fixed: dict[tuple[int, str], tuple[int | None, int | None]] = {}
    for conversation, pieces in borders.groupby("conversation"):
        # Viterbi over whole pieces: the best state at the end of each.
        score, back = np.full(_STATES + 1, -np.inf), []
        score[-1] = 0.0
        for scores in pieces["scores"]:
            ways = score[:, None] + np.reshape(scores, (_STATES + 1, _STATES))
            back.append(ways.argmax(axis=0))
            score = np.append(ways.max(axis=0), -np.inf)
        state = int(score.argmax())
        for task, came in zip(reversed(pieces["task"].tolist()), reversed(back)):
            before = int(came[state])
            fixed[task, conversation] = (before if before < _STATES else None, state)
            state = before
    shared = sc.broadcast(fixed)

    def speak(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, columns = [], ["conv_id", "part", "turn", "role", "text", "continues"]
        for conversation, _, _, rows_, lines in _pieces(batches):
            observed = [[_observe(x) for x in part] for part in lines]
            before, last = shared.value.get((TaskContext.get().partitionId(), conversation), (None, None))
            states = iter(best_path(model, np.array([o for part in observed for o, _ in part]), before, last).tolist())
            for conv_id, part, texts, seen in zip(rows_["conv_id"], rows_["part"], lines, observed):
                turns: list[list] = []
                for line, (_, marker), state in zip(texts, seen, states):
                    if state % 2 == 0 or not turns:
                        turns.append([conv_id, part, len(turns), ROLES[state // 2], [line[marker:] if state % 2 == 0 else line], state % 2 == 1])
                    else:
                        turns[-1][4].append(line)
                out += [[*t[:4], "\n".join(t[4]), t[5]] for t in turns]
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)

    conv_type = transcripts.schema["conv_id"].dataType.simpleString()
    turns = rows.mapInPandas(speak, f"conv_id {conv_type}, part long, turn int, role string, text string, continues boolean")
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")))
