"""Format conversations for training using only built-in Spark functions.

A template defines the markup and a finite-state machine over roles. The state is the previous
turn's role, so each turn is validated against its predecessor only, and a conversation of any
length can be validated in chunks. Each turn produces three segments, each with a loss mask flag.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    length,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from orderlake.operators.frames import any_of, stack_rows
from orderlake.operators.ordered import with_running_values


@dataclass(frozen=True)
class Role:
    """A state in the role state machine, with its rendered ``label`` and allowed next roles."""

    label: str
    followers: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("System", ("user",), may_start=True),
        "user": Role("User", ("assistant",), may_start=True),
        "assistant": Role("Assistant", ("user", "tool"), may_end=True, loss=True),
        "tool": Role("Tool", ("assistant", "tool")),
    }


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``opener``, role label, ``separator``, text, ``closer``.

    In message text, the ``escape`` character and the control strings are encoded as the escape
    character plus a digit. This is reversible and prevents text from injecting a turn. An
    undeclared role is labelled with the escape character, ``?`` and its hex-encoded name. Set
    ``loss_on_closer`` to also train the model to end its turns.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>\n"
    escape: str = "\\"
    loss_on_closer: bool = False

    def __post_init__(self):
        _, opener, closer = self._controls
        if len(self.escape) != 1 or not opener or not closer:
            raise ValueError(
                "a template needs an opener, a closer and one escape character"
            )
        if set(opener + closer) & set(f"{self.escape}012") or self.escape.isdigit():
            raise ValueError(
                "control strings cannot share characters with their escapes"
            )
        if any(closer.startswith(closer[start:]) for start in range(1, len(closer))):
            raise ValueError("a closer that overlaps itself could start inside a text")
        labels = [role.label for role in self.roles.values()]
        if len(set(labels)) < len(labels) or not all(map(str.isalnum, labels)):
            raise ValueError("roles need different labels of letters and digits")
        if not self.separator or self.separator[0].isalnum():
            raise ValueError("the separator must mark the end of a label")

    @property
    def _controls(self) -> list[str]:
        return [self.escape, self.opener.strip(), self.closer.strip()]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return _replace_all(
            text, [(c, f"{self.escape}{i}") for i, c in enumerate(self._controls)]
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the original text. Inverse of ``escaped``."""
        replacements = [
            (f"{self.escape}{i}", control) for i, control in enumerate(self._controls)
        ]
        return _replace_all(text, replacements[::-1])

    def label(self, role: Column) -> Column:
        """Map a role name to its rendered label."""
        fallback = concat(lit(f"{self.escape}?"), F.hex(role))
        return _map_values(
            role, {name: r.label for name, r in self.roles.items()}, fallback
        )

    def role(self, label: Column) -> Column:
        """Map a rendered label back to its role name. Inverse of ``label``."""
        fallback = unhex(substr(label, lit(3))).cast("string")
        return _map_values(
            label, {r.label: name for name, r in self.roles.items()}, fallback
        )

    def is_role(self, role: Column, flag: str) -> Column:
        """Check whether ``role`` is declared with the given flag set, such as ``may_end``."""
        return any_of(
            role == name for name, r in self.roles.items() if getattr(r, flag)
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``state`` can transition to ``role``. Null is the initial state."""
        transitions = (
            (state == name) & role.isin(*r.followers) for name, r in self.roles.items()
        )
        return when(state.isNull(), self.is_role(role, "may_start")).otherwise(
            any_of(transitions)
        )


def format_segments(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns into segments.

    Each segment has a ``conv_id``, a zero-based ``position``, ``text`` and a ``loss`` flag, plus
    its turn's ``role`` and ``in_order``, which marks a valid role transition. Out-of-order turns
    are flagged but still formatted. Turns are sorted by turn number (nulls last), then by role and
    text. A null role or text is treated as empty, duplicate rows are separate turns, and rows with
    a null id form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    # Rows that tie on these keys are identical, so their relative order does not matter.
    sort_keys = ["unnumbered", "turn", "role", "text"]
    with_state = with_running_values(
        normalized,
        ["conv_id"],
        sort_keys,
        sums={"count": lit(1)},
        previous={"state": "role"},
    )

    role = col("role")
    has_loss = template.is_role(col("role"), "loss")
    header = concat(lit(template.opener), template.label(role), lit(template.separator))
    parts = [
        (header, False),
        (template.escaped(col("text")), has_loss),
        (template.closer, has_loss & lit(template.loss_on_closer)),
    ]
    segments = stack_rows(
        {"position": len(parts) * (col("count") - 1) + i, "text": text, "loss": loss}
        for i, (text, loss) in enumerate(parts)
    )
    in_order = template.allows(col("state"), role).alias("in_order")
    return with_state.select("conv_id", "role", in_order, segments)


def assemble_conversations(
    segments: DataFrame, template: Template = Template()
) -> DataFrame:
    """Return one row per ``conv_id`` with its formatted ``text`` and ordered ``segments``.

    A conversation is ``in_order`` if all its turns are, and ``complete`` if its last role may end
    it. Each conversation is collected into one value and must fit in a single task; keep longer
    ones as segments.
    """
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list(struct("position", "text", "loss"))).alias("segments"),
        bool_and("in_order").alias("in_order"),
        template.is_role(max_by("role", "position"), "may_end").alias("complete"),
    )
    return conversations.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: Template = Template()) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        turn = substr(turn, lit(len(template.opener) + 1))
        label = substring_index(turn, template.separator, 1)
        body = substr(turn, length(label) + len(template.separator) + 1)
        return struct(
            template.role(label).alias("role"), template.unescaped(body).alias("text")
        )

    closer_pattern = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.closer
    )
    return transform(array_remove(split(text, closer_pattern), ""), parse_turn)


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _map_values(value: Column, mapping: Mapping[str, str], default: Column) -> Column:
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), default)
