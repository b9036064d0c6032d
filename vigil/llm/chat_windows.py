"""Chat formatting in budgeted windows for training.

A conversation is cut into windows of whole turns.  Running sums of turn tokens choose the
cuts: a window takes turns for as long as they fit its budget, after the leading system turn,
which every window keeps, and as many turns of the history before it as fit a small share of
the budget.  Each assistant turn is a target in exactly one window; where it is repeated as
history it is masked.  All turns of a window together keep to the budget.  Only a turn that is
too large for it gets a window of its own, with the system turn but without history.

Turns are marked by ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.  Control
strings inside roles and texts are broken up by a backslash, backslashes are doubled, and
``read_back`` undoes both exactly.

Defined results for odd input: a NULL text or role counts as an empty one; turns are ordered
by ``turn`` (NULL first), then role and text, and repeated rows are turns of their own; a row
without ``conv_id`` belongs to the conversation NULL; only a system turn that comes first is
retained; an empty table gives no windows.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.statistics import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
#: Strings that chat templates give a meaning to, none of which may survive inside a text.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROL_STRINGS, doubled)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_tokens(text: Column) -> Column:
    """A cautious estimate that needs no tokenizer, and four tokens for the marks of the turn.

    Two letters or spaces make a token, so that unusual words are not counted too low.  Any
    other byte may be one of its own: digits and symbols often are, and so are parts of letters
    in scripts that a vocabulary hardly covers.
    """
    other = F.octet_length(F.regexp_replace(text, "[A-Za-z ]+", ""))
    return F.ceil((F.octet_length(text) - other) / 2) + other + 4


def format_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\\n"))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), escape(turn["text"]), F.lit(TURN_END))


def _spans(turns: Column, budget: int) -> Column:
    """``first, past, next`` for each window: its first repeated turn, its first new turn and the turn after its last.

    New turns have ``budget`` tokens, less those of the system turn wherever that is repeated.
    """
    kind = "struct<spans:array<struct<first:int,past:int,next:int>>,past:int,used:bigint>"

    opening = F.get(turns, F.lit(0))
    retained = F.when(opening["role"] == "system", opening["tokens"]).otherwise(0)
    room = lambda state: F.lit(budget) - F.when(state["past"] > 0, retained).otherwise(0)

    def close(state: Column, upto: Column) -> Column:
        """The spans with the open window closed before turn ``upto``."""
        past, last = state["past"], F.get(turns, upto - 1)
        fits = last["before"] + last["tokens"] - state["used"] <= room(state)
        first = F.when(fits, F.get(turns, past)["reach"]).otherwise(past)
        return F.array_append(state["spans"], F.struct(first.alias("first"), past.alias("past"), upto.alias("next")))

    def add(state: Column, turn: Column) -> Column:
        full = (turn["before"] + turn["tokens"] - state["used"] > room(state)) & (turn["i"] > state["past"])
        return F.when(full, F.struct(
            close(state, turn["i"]).alias("spans"), turn["i"].alias("past"), turn["before"].alias("used")
        ).cast(kind)).otherwise(state)

    start = F.struct(F.array().alias("spans"), F.lit(0).alias("past"), F.lit(0).alias("used")).cast(kind)
    return let(F.aggregate(turns, start, add), lambda last: close(last, F.size(turns)))


def format_windows(
    conversations: DataFrame, budget: int = 2048, history_share: float = 0.25, tokens: Column | None = None
) -> DataFrame:
    """Training windows of ``conversations`` (``conv_id, turn, role, text``).

    ``tokens`` gives the size of each turn, at least 1, where it is known better than by ``count_tokens``.
    Returns ``conv_id, window, text, turns``, where ``turns`` lists for every turn in the text
    its number, its ``start`` and ``length`` in code points and whether it is ``repeated``
    from an earlier window or a ``target`` of the loss.
    """
    text = F.coalesce("text", F.lit(""))
    size = (count_tokens(text) if tokens is None else tokens).cast("long")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), size.alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = turns.select(
        "conv_id", "role", "text", "tokens", (F.sum("tokens").over(order) - F.col("tokens")).alias("before"),
        (F.count("*").over(order) - 1).cast("int").alias("i"),
    )
    room, history = int(budget * (1 - history_share)), int(budget * history_share)
    # Every turn has tokens, so "before" grows from turn to turn and the range holds just the turns that fit.
    fitting = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, 0)
    repeatable = F.when((F.col("i") > 0) | (F.col("role") != "system"), F.col("i"))
    reaching = summed.withColumn("reach", F.coalesce(F.min(repeatable).over(fitting), "i"))
    gathered = reaching.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("i", "before", "tokens", "role", "text", "reach"))).alias("all")
    )
    windows = gathered.select("conv_id", "all", F.posexplode(_spans(F.col("all"), room)).alias("window", "span"))
    system = F.filter(F.slice("all", 1, 1), lambda t: (t["role"] == "system") & (F.col("span.past") > 0))
    shown = F.concat(system, F.slice("all", F.col("span.first") + 1, F.col("span.next") - F.col("span.first")))
    parts = F.transform(shown, lambda t: F.struct(
        t["i"].alias("i"), format_turn(t).alias("formatted"), (t["i"] < F.col("span.past")).alias("repeated"),
        ((t["role"] == "assistant") & (t["i"] >= F.col("span.past"))).alias("target"),
    ))
    kind = "array<struct<i:int,start:bigint,length:bigint,repeated:boolean,target:boolean>>"

    def place(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        start = F.coalesce(last["start"] + last["length"], F.lit(0))
        return F.array_append(done, F.struct(
            part["i"].alias("i"), start.cast("bigint").alias("start"), F.char_length(part["formatted"]).cast("bigint").alias("length"),
            part["repeated"].alias("repeated"), part["target"].alias("target"),
        ))

    built = windows.select("conv_id", "window", parts.alias("parts"))
    return built.select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: p["formatted"]), "").alias("text"),
        F.aggregate("parts", F.array().cast(kind), place).alias("turns"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """``conv_id, i, role, text, target`` for every turn, read from the formatted text where it is not repeated."""
    new = windows.select("conv_id", "text", F.explode("turns").alias("t")).where("NOT t.repeated")
    body = F.substring(
        F.col("text"), (F.col("t.start") + len(TURN_START) + 1).cast("int"),
        (F.col("t.length") - len(TURN_START) - len(TURN_END)).cast("int"),
    )
    header = F.regexp_extract("body", r"(?s)^((?:[^\\\n]|\\.)*)\n", 1)
    return new.select("conv_id", "t.i", "t.target", body.alias("body")).select(
        "conv_id", "i", "target", unescape(header).alias("role"),
        unescape(F.substring(F.col("body"), F.char_length(header) + 2, F.char_length("body"))).alias("text"),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold: turns and loss text as lengths and SHA-256 digests."""
    turns = read_back(windows).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("i", "role", "text", "target"))).alias("all"))
    whole = F.array_join(F.transform("all", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("all", lambda t: t["target"]), lambda t: t["text"]), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    sizes = windows.groupBy("conv_id").agg(
        F.sum(F.char_length("text").cast("bigint")).alias("formatted_chars"), F.count("*").alias("n_windows")
    ).withColumnRenamed("conv_id", "_id")
    return turns.join(sizes, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", F.size("all").cast("bigint").alias("n_turns"), digest(whole).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), digest(loss).alias("loss_sha256"), "formatted_chars", "n_windows",
    )
