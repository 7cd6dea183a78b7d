"""Chat formatting: records of any known layout become one marked text with a loss mask.

A record may come as a JSON object or as ready fields.  The paths of its
nested fields are hashed to fingerprints, which select the first layout that
the record has all fields of, and with it the mapping from fields to turns.
Control strings inside texts are escaped, so that no text can forge a turn,
and the formatted text reads back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import let

START, SAYS, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: What must never appear in a formatted text but as control: the markers here, and those of other common templates.
CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"

#: Fields that hold a list of turns.
LISTS = ("messages", "conversations")

#: Layouts in the order they are tried: name, field paths, and turns as (role, field), or as (list, role field, text field).
LAYOUTS = (
    ("messages", ("messages.role", "messages.content"), ("messages", "role", "content")),
    ("conversations", ("conversations.from", "conversations.value"), ("conversations", "from", "value")),
    ("instruction with input", ("instruction", "input", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    ("instruction", ("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    ("completion", ("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    ("response", ("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
)

#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Spark's reader otherwise refuses texts above 20 million characters.
ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1)}
MESSAGES = "array<map<string, string>>"


def fields(texts: Column, **lists: Column) -> Column:
    """A record's fields: a map of all that hold a text, and the ``LISTS`` it has, as arrays of maps."""
    return F.struct(F.coalesce(texts, F.create_map().cast("map<string, string>")).alias("texts"),
                    *[lists.get(name, F.lit(None)).cast(MESSAGES).alias(name) for name in LISTS])


def json_fields(record: Column) -> Column:
    """``fields`` of a JSON object; none for anything else. Nested values count as their JSON text."""
    return let(F.from_json(record, "map<string, string>", ANY_LENGTH), lambda top: fields(
        top, **{name: F.from_json(F.try_element_at(top, F.lit(name)), MESSAGES, ANY_LENGTH) for name in LISTS}))


def field_paths(record: Column) -> Column:
    """The paths of all nested fields of a record. An empty list has every path that a layout asks of it."""
    paths = F.map_keys(record["texts"])
    for name in LISTS:
        keys = F.array_distinct(F.flatten(F.transform(F.filter(record[name], lambda m: m.isNotNull()), F.map_keys)))
        asked = F.array(*[F.lit(p) for _, layout, _ in LAYOUTS for p in layout if p.startswith(f"{name}.")])
        found = F.when(F.size(record[name]) == 0, asked).otherwise(F.transform(keys, lambda k: F.concat(F.lit(f"{name}."), k)))
        paths = F.concat(paths, F.coalesce(found, F.array().cast("array<string>")))
    return paths


def read_record(record: Column) -> Column:
    """Struct of a record's ``layout`` and its ``turns`` (role, text); both null if it has all fields of no layout.

    Fields that no layout asks for change nothing.  Null texts and roles are empty.
    """

    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        for other, usual in ROLES.items():
            role = F.when(role == other, usual).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def of_message(role: str, text: str) -> Callable[[Column], Column]:
        return lambda message: turn(F.try_element_at(message, F.lit(role)), F.try_element_at(message, F.lit(text)))

    def by(paths: Column) -> Column:
        found = F.lit(None)
        for name, asked, mapping in reversed(LAYOUTS):
            if isinstance(mapping[0], str):
                turns = F.transform(record[mapping[0]], of_message(*mapping[1:]))
            else:
                turns = F.array(*[turn(F.lit(role), F.try_element_at(record["texts"], F.lit(field))) for role, field in mapping])
            fingerprint = F.xxhash64(F.array_join(F.array_intersect(F.array(*map(F.lit, asked)), paths), ","))
            found = F.when(fingerprint == F.xxhash64(F.lit(",".join(asked))), F.struct(F.lit(name).alias("layout"), turns.alias("turns"))).otherwise(found)
        return found

    return let(field_paths(record), by)


def escape(text: Column) -> Column:
    """Put a backslash into every control string; what has backslashes there already gets one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_turns(turns: Column, learn: str = "assistant") -> Column:
    """Struct of the ``formatted`` text and its ``loss`` mask: spans (start, length) in code points of what ``learn`` says."""
    marked = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(SAYS)).alias("head"), escape(t["text"]).alias("body"), (t["role"] == learn).alias("learn")))

    def mask(parts: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start long, length long>>").alias("spans"))

        def step(state: Column, p: Column) -> Column:
            begin = state["at"] + F.length(p["head"])
            length = F.length(p["body"]).cast("long")
            span = F.array(F.struct(begin.alias("start"), length.alias("length")))
            return F.struct((begin + length + len(END)).alias("at"),
                            F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        return F.struct(text.alias("formatted"), F.aggregate(parts, start, step)["spans"].alias("loss"))

    return let(marked, mask)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    parts = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda p: p != "")

    def turn(part: Column) -> Column:
        return let(F.split(F.substr(part, F.lit(1), F.length(part) - len(END)), SAYS.replace("|", r"\|")),
                   lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def format_records(records: DataFrame, record: str = "record", learn: str = "assistant") -> DataFrame:
    """``records`` with ``layout``, ``formatted`` and ``loss``.

    ``record`` holds JSON texts or ``fields``.  All three are null for a
    record that has no known layout or is no JSON object, which is how to
    find and report those.  Input columns of these names are replaced.
    Equal records give equal texts; a record without turns gives an empty text.
    """
    value = F.col(record)
    if records.schema[record].dataType.typeName() == "string":
        value = json_fields(value)
    kept = [c for c in records.columns if c not in ("layout", "formatted", "loss")]
    read = records.select(*kept, let(value, read_record).alias("_read"))
    return read.select(*kept, "_read.layout", format_turns(F.col("_read")["turns"], learn).alias("_done")).select(
        *kept, "layout", "_done.formatted", "_done.loss")


def conversation_records(rows: DataFrame, id: str = "conv_id") -> DataFrame:
    """One ``record`` in the messages layout per conversation, from one row per turn.

    Turns keep their order by ``turn`` (null first; ties by role and text).
    Repeated rows stay.  A conversation must fit in one row, as its result does.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(said)), lambda m: F.create_map(F.lit("role"), m["role"], F.lit("content"), m["content"]))
    return rows.groupBy(id).agg(fields(F.lit(None), messages=messages).alias("record"))
