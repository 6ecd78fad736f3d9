"""Data model for the specimen collection: specimens, taxa, collectors, sites and gatherings.

gathering_responsible <--+
                         +-- gathering <--+
site <-------------------+                +-- specimen
taxon <-----------------------------------+
"""

from accessio.model.spec import (
    BATCH_NO,
    REASON,
    SOURCE_SEQ,
    Field,
    ForeignKey,
    Model,
    Table,
)

# The taxonomic ranks, highest first.
RANKS = (
    "kingdom_name",
    "phylum_division_name",
    "class_name",
    "order_name",
    "family_name",
    "genus_name",
    "species_name",
)

# Maximum lengths in characters, for rank columns and for all other length-limited columns.
RANK_LIMIT = 50
TEXT_LIMIT = 250

TAXON = Table(
    "taxon",
    (
        Field("taxon_id", "bigint", nullable=False),
        *(Field(rank, max_length=RANK_LIMIT) for rank in RANKS),
        Field("scientific_name", max_length=TEXT_LIMIT),
    ),
    key=("taxon_id",),
    origin=(BATCH_NO, SOURCE_SEQ),
)

COLLECTOR = Table(
    "gathering_responsible",
    (
        Field("gathering_responsible_id", "bigint", nullable=False),
        Field(
            "name",
            nullable=False,
            max_length=TEXT_LIMIT,
            source="gathering_responsible",
        ),
    ),
    key=("gathering_responsible_id",),
    natural_key=("name",),
    origin=(BATCH_NO,),
    called="collector",
)

SITE = Table(
    "site",
    (
        Field("site_id", "bigint", nullable=False),
        Field("latitude", nullable=False, max_length=TEXT_LIMIT),
        Field("longitude", nullable=False, max_length=TEXT_LIMIT),
        Field("site_description", nullable=False),
    ),
    key=("site_id",),
    origin=(BATCH_NO,),
)

GATHERING = Table(
    "gathering",
    (
        Field("gathering_id", "bigint", nullable=False),
        Field("gathering_date", "date", nullable=False),
        Field("gathering_responsible_id", "bigint", nullable=False),
        Field("site_id", "bigint", nullable=False),
    ),
    key=("gathering_id",),
    natural_key=("gathering_date", "gathering_responsible_id", "site_id"),
    foreign_keys=(
        ForeignKey("gathering_responsible_id", COLLECTOR),
        ForeignKey("site_id", SITE),
    ),
    searched_by=("gathering_date", "site_id"),
    origin=(BATCH_NO, SOURCE_SEQ),
)

SPECIMEN = Table(
    "specimen",
    (
        Field("specimen_id", "bigint", nullable=False),
        Field("specimen_description"),
        Field("specimen_cost", max_length=TEXT_LIMIT),
        Field("taxon_id", "bigint", nullable=False),
        Field("gathering_id", "bigint", nullable=False),
    ),
    key=("specimen_id",),
    foreign_keys=(ForeignKey("taxon_id", TAXON), ForeignKey("gathering_id", GATHERING)),
    origin=(BATCH_NO, SOURCE_SEQ),
)

RECORD = Table(
    "specimen_record",
    (
        Field("specimen_id", "bigint"),
        Field("specimen_description"),
        Field("specimen_cost"),
        Field("taxon_id", "bigint"),
        *(Field(rank) for rank in RANKS),
        Field("scientific_name"),
        Field("gathering_date", "date"),
        Field("gathering_responsible"),
        Field("site_id", "bigint"),
        Field("latitude"),
        Field("longitude"),
        Field("site_description"),
    ),
    key=("specimen_id",),
)

COLLECTION = Model(
    record=RECORD,
    # Records missing any of these columns are incomplete. site_id is deliberately excluded: a
    # record without it passes cleaning and is quarantined on load, where a curator can review it.
    required=(
        "specimen_id",
        "taxon_id",
        "specimen_cost",
        "gathering_date",
        "gathering_responsible",
        "latitude",
        "longitude",
        "site_description",
    ),
    tables=(TAXON, COLLECTOR, SITE, GATHERING, SPECIMEN),
)

# The natural key of a gathering, in terms of the wide record's columns.
VISIT_KEY = ("gathering_date", "gathering_responsible", "site_id")

STAGING = Table(
    "specimen_staging", (*RECORD.fields, BATCH_NO, Field("entered_at", "timestamp"))
)

# Previously rejected records resubmitted by curators. A retry adds a reason if one fails again.
REPAIRED_QUARANTINE = Table(
    "quarantine",
    (Field("quarantine_id", "bigint"), *RECORD.fields, Field("delivery_no", "int")),
    origin=(REASON,),
)

IMPORT_LINES = Table(
    "import_lines", (Field("line_id", "bigint"), Field("file_name"), Field("line"))
)
