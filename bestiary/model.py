"""Declarative warehouse model: the paths kept for each endpoint and the mapping from documents to storage rows.

Extraction, routing, the loads and the audits are all generated from this module, so a new endpoint
or storage table is added here and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass

# The paths kept from each endpoint's documents, in addition to id and name.
DECLARED_PATHS: dict[str, tuple[str, ...]] = {
    "creature": ("stats.base_stat", "stats.stat.url"),
    "creature-species": ("generation.url", "varieties.creature.url"),
    "generation": (),
    "move": ("learned_by_creature.url",),
    "stat": (),
    "type": ("creature.creature.url",),
}

# Every endpoint has a staging table of the same name.
ENTITIES = tuple(DECLARED_PATHS)

LOAD_INTERVAL_MINUTES = 5


@dataclass(frozen=True)
class Field:
    """A non-nullable storage column, read from a dotted ``path`` in the document or in a list element."""

    column: str
    path: str
    type: str = "bigint"
    in_element: bool = False


@dataclass(frozen=True)
class StorageTable:
    """A storage table loaded from one entity's documents.

    Without ``list_key`` it is an entity table, with a row per document. With it, it is a link table,
    with a row per element of that list and a surrogate key ``id``.
    """

    name: str
    entity: str
    fields: tuple[Field, ...] = (Field("id", "id"), Field("name", "name", "string"))
    list_key: str | None = None

    @property
    def is_link(self) -> bool:
        return self.list_key is not None

    @property
    def columns(self) -> list[str]:
        """The columns extracted from documents."""
        return [field.column for field in self.fields]

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a row: an entity's id, or both foreign keys of a link."""
        return self.columns[: 2 if self.is_link else 1]

    @property
    def schema(self) -> str:
        surrogate_key = ["id bigint"] if self.is_link else []
        return ", ".join(
            surrogate_key + [f"{field.column} {field.type}" for field in self.fields]
        )


DIM_CREATURE = StorageTable("dim_creature", "creature")
DIM_GENERATION = StorageTable("dim_generation", "generation")
DIM_MOVE = StorageTable("dim_move", "move")
DIM_STAT = StorageTable("dim_stat", "stat")
DIM_TYPE = StorageTable("dim_type", "type")

CREATURE_GENERATION = StorageTable(
    "creature_generation",
    "creature-species",
    (
        Field("creature_id", "creature.id", in_element=True),
        Field("generation_id", "generation.id"),
    ),
    list_key="varieties",
)
CREATURE_MOVE = StorageTable(
    "creature_move",
    "move",
    (Field("creature_id", "id", in_element=True), Field("move_id", "id")),
    list_key="learned_by_creature",
)
CREATURE_STAT = StorageTable(
    "creature_stat",
    "creature",
    (
        Field("creature_id", "id"),
        Field("stat_id", "stat.id", in_element=True),
        Field("base_stat", "base_stat", "int", in_element=True),
    ),
    list_key="stats",
)
CREATURE_TYPE = StorageTable(
    "creature_type",
    "type",
    (Field("creature_id", "creature.id", in_element=True), Field("type_id", "id")),
    list_key="creature",
)

ENTITY_TABLES = (DIM_CREATURE, DIM_GENERATION, DIM_MOVE, DIM_STAT, DIM_TYPE)
LINK_TABLES = (CREATURE_GENERATION, CREATURE_MOVE, CREATURE_STAT, CREATURE_TYPE)
STORAGE_TABLES = ENTITY_TABLES + LINK_TABLES

# The tables present in a data directory. No load has populated dim_stat yet, so it starts empty.
STORED_TABLES = tuple(table for table in STORAGE_TABLES if table != DIM_STAT)
