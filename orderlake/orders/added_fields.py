"""Schema evolution: fields that producers have added to the seven base order fields."""

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructType

from orderlake.operators.dimensions import Dimension
from orderlake.schemas import FACT_SALES, make_schema


@dataclass(frozen=True)
class AddedFields:
    """Extra string fields propagated from the topic to the star schema; null in older rows.

    Each ``dimensional`` field gets its own dimension table, in which null is a member. ``plain``
    fields stay in the fact table. Both act as deduplication tie-breakers, in that order.
    """

    dimensional: tuple[str, ...] = ()
    plain: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all added fields."""
        return (*self.dimensional, *self.plain)

    @property
    def dimensions(self) -> list[Dimension]:
        """The dimensions added to the star schema."""
        return [
            Dimension(f"dim_{name}", f"{name}_key", {name: name})
            for name in self.dimensional
        ]

    def widen(self, schema: StructType) -> StructType:
        """Return a message or layer schema with the added fields appended."""
        if conflicts := set(schema.names) & set(self.names):
            raise ValueError(f"an order has {', '.join(sorted(conflicts))} already")
        return make_schema(schema, **dict.fromkeys(self.names, StringType()))

    def dimension_schemas(self) -> dict[str, StructType]:
        """Return the schemas of the added ``dimensions``, keyed by table name."""
        return {
            d.name: make_schema(
                **{d.key: LongType()}, **dict.fromkeys(d.identity, StringType())
            )
            for d in self.dimensions
        }

    def fact_schema(self) -> StructType:
        """Return the fact schema with the new foreign keys and plain fields appended."""
        foreign_keys = {dimension.key: LongType() for dimension in self.dimensions}
        return make_schema(
            FACT_SALES, **foreign_keys, **dict.fromkeys(self.plain, StringType())
        )


NO_FIELDS = AddedFields()
