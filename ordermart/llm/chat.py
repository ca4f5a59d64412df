"""Format chat logs as canonical JSON, with tool calls linked, ordered and validated.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``. For two roles the text is JSON:

* ``tool_call``: ``{"id", "name", "arguments", "depends_on"}``. The arguments are an object or its
  JSON-encoded string. ``depends_on`` optionally lists the calls whose results this call requires.
* ``tool_result``: ``{"id", "content"}``, with the id of the corresponding call.

Each message stays in its own row throughout, so a conversation may have any length. Only built-in
Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.json_schema import find_violations
from ordermart.operators.columns import select_columns
from ordermart.operators.joins import lookup_join
from ordermart.operators.ordering import running_totals
from ordermart.scratch import Materializer, store, working_tables

CALL, RESULT = "tool_call", "tool_result"
MESSAGES_PER_RECORD = 1_000

_CALL_KEY = ["conv_id", "call_id"]
_MAX_TURN = 2**63 - 1


def format_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool results to calls by id, then order, validate and serialise the messages.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Returns one row per message:
    ``conv_id``, ``position`` (consecutive from 0), ``turn``, ``role``, ``call_id``, ``problems``
    and ``json``, which has recursively sorted keys, no whitespace and no null message fields.

    Messages are ordered by turn, except that a call follows its dependencies and a result directly
    follows its call. Invalid messages are kept and flagged in ``problems``: ``malformed``,
    ``unknown_tool``, ``<path>: <keyword>`` for arguments, ``repeated_id``, ``unanswered``,
    ``orphan_result``, ``unknown_dependency`` or ``circular_dependency`` (at least one call per
    cycle, which is not moved any further). If calls or results share an id, the first is linked.

    Identical rows are deduplicated. Null conversation ids form one conversation, null turns sort
    last, and ties on turn are broken by row hash. Other columns are ignored.
    """
    df = select_columns(messages, ["conv_id", "turn", "role", "text"])
    df = df.withColumn("message", F.unhex(F.md5(_to_canonical_json(*df.columns))))
    sort_key = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)), "message"
    )
    with working_tables(messages.sparkSession) as materialize:
        metadata = materialize(
            _parse_tool_messages(df)
            .select(*_CALL_KEY, sort_key.alias("line"), "role", "name", "depends_on")
            .distinct()
        )
        calls = _sort_calls_topologically(
            materialize(_join_calls_to_results(metadata)), materialize
        )
        positions = store(_assign_message_positions(metadata, calls))

    is_tool_message = F.col("call_id").isNotNull()
    name = F.coalesce("name", "linked_name").alias("name")
    tool_fields = [
        "arguments",
        "content",
        "depends_on",
        F.col("call_id").alias("id"),
        name,
        "role",
    ]
    return _parse_tool_messages(
        df.dropDuplicates(["message"]).join(positions, "message")
    ).select(
        "conv_id",
        "position",
        "turn",
        "role",
        "call_id",
        F.concat(_validate_tool_arguments(tools), "problems").alias("problems"),
        F.when(is_tool_message, _to_canonical_json(*tool_fields))
        .otherwise(_to_canonical_json(F.col("text").alias("content"), "role"))
        .alias("json"),
    )


def build_transcripts(
    formatted: DataFrame, messages_per_record: int = MESSAGES_PER_RECORD
) -> DataFrame:
    """Aggregate formatted messages into ``{"messages":[...]}``, splitting long conversations.

    Returns ``conv_id``, ``part`` (zero-based), ``n_problems`` and ``json``.
    """
    messages_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "json")))["json"], ","
    )
    part = F.floor(F.col("position") / messages_per_record)
    return formatted.groupBy("conv_id", part.alias("part")).agg(
        F.sum(F.size("problems")).alias("n_problems"),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )


def _to_canonical_json(*fields: Column | str) -> Column:
    """Serialise fields to JSON. Pass them in alphabetical order; variant keys are already sorted."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def _parse_tool_messages(df: DataFrame) -> DataFrame:
    """Parse tool message fields into columns. A tool message without a ``call_id`` is malformed."""

    def get_field(role: str, name: str, data_type: str) -> Column:
        return F.when(
            F.col("role") == role, F.try_variant_get("body", f"$.{name}", data_type)
        )

    arguments = F.coalesce(
        F.try_parse_json(get_field(CALL, "arguments", "string")),
        get_field(CALL, "arguments", "variant"),
    )
    depends_on = F.array_compact(get_field(CALL, "depends_on", "array<string>"))
    body = F.when(F.col("role").isin(CALL, RESULT), F.try_parse_json("text"))
    return df.withColumn("body", body).withColumns(
        {
            "call_id": F.try_variant_get("body", "$.id", "string"),
            "name": get_field(CALL, "name", "string"),
            "arguments": arguments,
            "depends_on": F.nullif(
                F.sort_array(F.array_distinct(depends_on)), F.array()
            ),
            "content": get_field(RESULT, "content", "variant"),
        }
    )


def _join_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Hash-join the first call with each id to the first result with that id."""

    def get_first_per_id(role: str, *fields: str) -> DataFrame:
        messages = metadata.filter(
            (F.col("role") == role) & F.col("call_id").isNotNull()
        )
        earliest = messages.groupBy(*_CALL_KEY).agg(
            F.min(F.struct("line", *fields)).alias("first")
        )
        return earliest.select(*_CALL_KEY, "first.*")

    calls = get_first_per_id(CALL, "name", "depends_on").withColumnRenamed(
        "line", "call_line"
    )
    results = get_first_per_id(RESULT).withColumnRenamed("line", "result_line")
    return lookup_join(calls, results.hint("shuffle_hash"), _CALL_KEY, match_nulls=True)


def _sort_calls_topologically(calls: DataFrame, materialize: Materializer) -> DataFrame:
    """Add the topological sort key ``place``: an anchor line and the dependency depth after it.

    Each call starts at its own line and is moved after its dependencies until the order converges.
    An already ordered log takes one iteration, however long its dependency chains. Each call tracks
    the chain that moved it; a cycle is detected when a call would be moved by a chain containing it.
    """
    dependency_key = ["conv_id", "needed"]
    dependencies = calls.select(*_CALL_KEY, F.explode("depends_on").alias("needed"))
    calls = calls.withColumns(
        {
            "place": F.struct(
                F.col("call_line").alias("line"), F.lit(0).alias("depth")
            ),
            "chain": F.array("call_id"),
            "is_circular": F.lit(False),
        }
    )
    next_place = F.col("place").withField("depth", F.col("place.depth") + 1)
    is_out_of_order = ~F.col("is_circular") & (
        F.col("push.place") > F.col("place")
    ).eqNullSafe(True)
    forms_cycle = F.array_contains("push.chain", F.col("call_id"))
    should_move = is_out_of_order & ~forms_cycle
    extended_chain = F.array_append("push.chain", F.col("call_id"))
    while True:
        candidates = calls.select(
            *_CALL_KEY, F.struct(next_place.alias("place"), "chain")
        )
        updates = (
            lookup_join(
                dependencies,
                candidates.toDF(*dependency_key, "offer"),
                dependency_key,
                match_nulls=True,
            )
            .groupBy(*_CALL_KEY)
            .agg(
                F.max("offer").alias("push"),
                F.bool_or(F.isnull("offer")).alias("lacks_call"),
            )
        )
        calls = materialize(
            lookup_join(calls.drop("lacks_call"), updates, _CALL_KEY, match_nulls=True)
            .withColumns(
                {
                    "moved": should_move,
                    "place": F.when(should_move, F.col("push.place")).otherwise(
                        F.col("place")
                    ),
                    "chain": F.when(should_move, extended_chain).otherwise(
                        F.col("chain")
                    ),
                    "is_circular": F.col("is_circular")
                    | (is_out_of_order & forms_cycle),
                }
            )
            .drop("push")
        )
        if calls.filter("moved").isEmpty():
            return calls


def _assign_message_positions(metadata: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``position``, linked tool name and linking ``problems``."""
    line = F.col("line")
    is_call = F.col("role") == CALL
    is_result = F.col("role") == RESULT
    has_id = F.col("call_id").isNotNull()
    is_first_call = line == F.col("call_line")
    is_linked = line.eqNullSafe(F.col("call_line")) | line.eqNullSafe(
        F.col("result_line")
    )
    checks = {
        "malformed": (is_call | is_result) & ~has_id,
        "repeated_id": F.col("call_line").isNotNull() & ~is_linked,
        "unanswered": is_first_call & F.col("result_line").isNull(),
        "orphan_result": has_id & F.col("call_line").isNull(),
        "unknown_dependency": is_first_call & F.col("lacks_call"),
        "circular_dependency": is_first_call & F.col("is_circular"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    default_place = F.struct(line, F.lit(0).alias("depth"))
    keyed = lookup_join(
        metadata.drop("name", "depends_on"), calls, _CALL_KEY, match_nulls=True
    ).select(
        "conv_id",
        F.when(is_linked, F.col("place")).otherwise(default_place).alias("place"),
        F.when(is_linked, F.struct("call_line", is_result)).alias("within_place"),
        F.col("line.message").alias("message"),
        F.when(is_linked, F.col("name")).alias("linked_name"),
        problems.alias("problems"),
    )
    numbered = running_totals(
        keyed, ["conv_id"], ["place", "within_place"], {"number": F.lit(1)}
    )
    return numbered.select(
        "message", (F.col("number") - 1).alias("position"), "linked_name", "problems"
    )


def _validate_tool_arguments(tools: Mapping[str, Mapping]) -> Column:
    is_call = (F.col("role") == CALL) & F.col("call_id").isNotNull()
    arguments = F.coalesce("arguments", F.parse_json(F.lit("{}")))
    problems = F.when(~is_call.eqNullSafe(True), F.array().cast("array<string>"))
    for name, schema in tools.items():
        problems = problems.when(
            F.col("name") == name, find_violations(arguments, schema)
        )
    return problems.otherwise(F.array(F.lit("unknown_tool")))
