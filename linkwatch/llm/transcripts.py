"""Speaker roles of chat transcripts, decoded line by line, and their canonical rendering.

A hidden Markov model reads a transcript as a sequence of lines. A line's role
(``user``, ``assistant`` or ``system``) depends on the role before it; the line shows a
speaker marker, or none, and features of its text. The model is counted from labelled
lines; Viterbi decoding finds the likeliest roles of a whole transcript.

Transcripts of any length are decoded in blocks of lines: each block is reduced to a small
matrix of best scores from entry role to exit role, the matrices of a transcript are
chained, and each block is then decoded between its two known roles. The result equals
one pass over the whole transcript, and no task holds more than a block's lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.runtime import stored

ROLES = ["user", "assistant", "system"]
# Spellings of speaker markers at the start of a line, by the role they usually name.
MARKERS = {
    "user": ["user", "human", "customer", "client", "question", "q", "me", "you"],
    "assistant": ["assistant", "ai", "bot", "agent", "support", "answer", "a", "model"],
    "system": ["system", "instructions", "context"],
}
BLOCK_LINES = 256
_names = "|".join(sorted((re.escape(n) for names in MARKERS.values() for n in names), key=len, reverse=True))
MARKER = rf"(?i)^\s*(?:<\|?|\[|\*\*|#+\s*)?({_names})(?:\|?>|\]|\*\*)?\s*(?::|>|\||-\s|$)\s*(?:\*\*)?\s*"
FEATURES = ["marker", "length", "question", "first"]


def line_features(line: Column, number: Column) -> dict[str, Column]:
    """What a line shows: its marker's group, length class, question mark, and whether it opens the transcript."""
    text = F.coalesce(line, F.lit(""))
    name = F.lower(F.regexp_extract(text, MARKER, 1))
    marker = F.lit("none")
    for role, names in MARKERS.items():
        marker = F.when(name.isin(names), role).otherwise(marker)
    return {
        "marker": marker,
        "length": F.least(F.floor(F.log2(F.length(text) + 1) / 2), F.lit(5)).cast("string"),
        "question": text.rlike(r"\?\s*$").cast("string"),
        "first": (number == 0).cast("string"),
    }


def train_roles(labelled: DataFrame) -> dict:
    """Log-probabilities from labelled lines: ``transcript_id, line_no, line, role``.

    Each line counts with the role of the line before it. Lines with other or null roles are skipped.
    """
    known = labelled.where(F.col("role").isin(ROLES)).withColumns(line_features(F.col("line"), F.col("line_no")))
    before = F.lag("role").over(Window.partitionBy("transcript_id", F.floor(F.col("line_no") / BLOCK_LINES)).orderBy("line_no"))
    counts = known.withColumn("before", F.coalesce(before, F.lit("")))
    rows = counts.groupBy("before", "role", *FEATURES).count().collect()  # a few hundred combinations at most
    step = np.ones((len(ROLES), len(ROLES)))
    start = np.ones(len(ROLES))
    show = {f: {} for f in FEATURES}
    for r in rows:
        y = ROLES.index(r["role"])
        if r["before"]:
            step[ROLES.index(r["before"]), y] += r["count"]
        elif r["first"] == "true":
            start[y] += r["count"]
        for f in FEATURES:
            show[f].setdefault(r[f], np.zeros(len(ROLES)))[y] += r["count"]
    # A marker that training never saw still speaks for the role it names.
    for role in ROLES:
        show["marker"].setdefault(role, np.zeros(len(ROLES)))[ROLES.index(role)] += 10
    log_show = {}
    for f, values in show.items():
        total = sum(values.values()) + len(values) + 1
        log_show[f] = {v: np.log((c + 1) / total) for v, c in values.items()}
        log_show[f][None] = np.log(1 / total)
    return {"start": np.log(start / start.sum()), "step": np.log(step / step.sum(1, keepdims=True)), "show": log_show}


def _shown(model: dict, lines: list) -> np.ndarray:
    """Log-probability of each line's features under each role."""
    out = np.zeros((len(lines), len(ROLES)))
    for f in FEATURES:
        table = model["show"][f]
        out += np.stack([table.get(x[f], table[None]) for x in lines])
    return out


def _block_scores(model: dict):
    """Per block: best score from each role before it to each role at its end."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            scores = []
            for block, lines in zip(pdf["block"], pdf["lines"]):
                shown = _shown(model, lines)
                best = (np.tile(model["start"], (len(ROLES), 1)) if block == 0 else model["step"]) + shown[0]
                for row in shown[1:]:
                    best = (best[:, :, None] + model["step"][None]).max(1) + row
                scores.append(best.ravel().tolist())
            yield pdf[["transcript_id", "block"]].assign(scores=scores)

    return run


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Roles before and at the end of each block of one transcript, from the blocks' small matrices."""
    pdf = pdf.sort_values("block")
    k = len(ROLES)
    scores = np.stack(pdf["scores"].map(np.asarray)).reshape(-1, k, k)
    total, back = scores[0][0], []
    for m in scores[1:]:
        paths = total[:, None] + m
        back.append(paths.argmax(0))
        total = paths.max(0)
    ends = [int(total.argmax())]
    for b in reversed(back):
        ends.append(int(b[ends[-1]]))
    ends.reverse()
    return pd.DataFrame({"transcript_id": pdf["transcript_id"], "block": pdf["block"], "enter": [-1, *ends[:-1]], "leave": ends})


def _decode(model: dict):
    """Roles of each block's lines between the roles around it; an end of -1 is free."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            decoded = []
            for enter, leave, lines in zip(pdf["enter"], pdf["leave"], pdf["lines"]):
                shown = _shown(model, lines)
                total = (model["start"] if enter < 0 else model["step"][enter]) + shown[0]
                back = []
                for row in shown[1:]:
                    paths = total[:, None] + model["step"]
                    back.append(paths.argmax(0))
                    total = paths.max(0) + row
                roles = [int(total.argmax()) if leave < 0 else leave]
                for b in reversed(back):
                    roles.append(int(b[roles[-1]]))
                decoded.append([ROLES[r] for r in reversed(roles)])
            sizes = [len(x) for x in decoded]
            flat = [x for lines in pdf["lines"] for x in lines]
            yield pd.DataFrame({
                "transcript_id": np.repeat(pdf["transcript_id"].to_numpy(), sizes),
                "line_no": [x["line_no"] for x in flat], "line": [x["line"] for x in flat], "role": [r for x in decoded for r in x],
            })

    return run


def recover_roles(lines: DataFrame, model: dict) -> DataFrame:
    """``transcript_id, line_no, line, role`` for every line of ``lines`` (``transcript_id, line_no, line``).

    ``line_no`` counts from 0 within a transcript; repeated numbers are read in the order
    of their text. A null line is an empty one. Other columns are ignored.
    """
    kind = dict(lines.dtypes)["transcript_id"]
    shown = lines.select(
        "transcript_id", F.col("line_no").cast("long").alias("line_no"), F.coalesce("line", F.lit("")).alias("line")
    ).withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES).cast("long")).withColumns(
        line_features(F.col("line"), F.col("line_no"))
    )
    blocks = shown.groupBy("transcript_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line", *FEATURES))).alias("lines")
    )
    # Only transcripts of several blocks need the chain.
    long = blocks.where("block > 0").select("transcript_id").distinct()
    ends = (
        blocks.join(long, "transcript_id", "left_semi")
        .mapInPandas(_block_scores(model), f"transcript_id {kind}, block long, scores array<double>")
        .groupBy("transcript_id")
        .applyInPandas(_chain, f"transcript_id {kind}, block long, enter int, leave int")
    )
    free = F.lit(-1)
    return blocks.join(ends, ["transcript_id", "block"], "left").select(
        "transcript_id", F.coalesce("enter", free).alias("enter"), F.coalesce("leave", free).alias("leave"), "lines"
    ).mapInPandas(_decode(model), f"transcript_id {kind}, line_no long, line string, role string")


def canonical_turns(roles: DataFrame) -> DataFrame:
    """``transcript_id, first_line, role, n_lines, text``: runs of lines with one role, without markers.

    A run ends where the role changes or a line names its speaker again. Runs are numbered
    within blocks of lines first; one row for each block then says where its numbers start and
    whether its first line continues the run before it. ``text`` is rendered as ``<|role|>`` and
    the lines, closed by ``<|end|>``.
    """
    order = Window.partitionBy("transcript_id", "block").orderBy("line_no", "line")
    before = F.lag("role").over(order)
    lines = roles.withColumns({
        "block": F.floor(F.col("line_no") / BLOCK_LINES), "named": F.regexp_extract("line", MARKER, 1) != ""
    }).withColumn("new", F.when(before.isNotNull() & ((before != F.col("role")) | F.col("named")), 1).otherwise(0))
    numbered = stored(lines.withColumn("run", F.sum("new").over(order)), "transcript-runs")
    place = F.struct("line_no", "line")
    blocks = numbered.groupBy("transcript_id", "block").agg(
        F.min_by(F.struct("role", "named"), place).alias("first"), F.max_by("role", place).alias("last"), F.max("run").alias("runs")
    )
    along = Window.partitionBy("transcript_id").orderBy("block")
    continues = F.lag("last").over(along).eqNullSafe(F.col("first.role")) & ~F.col("first.named")
    starts = blocks.withColumn("opens", F.when(continues, 0).otherwise(1)).select(
        F.col("transcript_id").alias("of"), F.col("block").alias("at"),
        (F.sum(F.col("opens") + F.col("runs")).over(along) - F.col("runs")).alias("start"),
    )
    joined = numbered.join(starts, F.col("transcript_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    body = F.struct("line_no", "line", F.regexp_replace("line", MARKER, "").alias("text"))
    turns = joined.groupBy("transcript_id", (F.col("start") + F.col("run")).alias("turn")).agg(
        F.min("line_no").alias("first_line"), F.first("role").alias("role"), F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(body)).alias("lines"),
    )
    text = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.array_join("lines.text", "\n"), F.lit("\n<|end|>"))
    return turns.select("transcript_id", "first_line", "role", "n_lines", text.alias("text"))
