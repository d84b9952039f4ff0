"""The built-in package for item loads: 54 validations and the inputs for both loaders."""

from __future__ import annotations

from loadgate.checks import master_checks as master
from loadgate.checks.group_checks import (
    Conflict,
    Frequency,
    DuplicateKeyCheck,
    SampleCheck,
    MultipleValuesCheck,
    Total,
)
from loadgate.checks.master_checks import (
    ExistingItemCheck,
    GroupFrequencyCheck,
    MasterCheck,
    UnknownUnits,
)
from loadgate.checks.model import Package
from loadgate.checks.row_checks import (
    ControlCharacterCheck,
    ForbiddenPatternCheck,
    MissingValueCheck,
    NonAsciiCheck,
    MaxLengthCheck,
)
from loadgate.functions.dates import decade
from loadgate.functions.text import ANY_SPACE, EDGE_SPACE, FORBIDDEN_IN_ID, id_suffix

NAME = "item_load"
ITEM_KEYS = ("tc_id",)

# A valid item id has the format <number>:<suffix>, where the suffix ends in P.
MULTIPLE_SUFFIXES_PATTERN = r":[^:]*:"
INVALID_SUFFIX_PATTERN = r"\A[^:]*\z|[^P]\z"


def _null_count_check(title: str, column: str) -> Total:
    return Total(title, f"count_if({column} IS NULL)", counting=True)


_VALIDATIONS = {
    # Load overview
    1: Total("INFO - Staged Rows", "count(*)", counting=True),
    2: Total("INFO - Staged Items", "count(DISTINCT tc_id)", counting=True),
    3: SampleCheck("INFO - Sample Rows", 200),
    4: DuplicateKeyCheck(
        "INFO - Revision Staged More Than Once", ("tc_id", "revision")
    ),
    # Matches against existing master data
    5: ExistingItemCheck("ISSUE - Item Already In Master", master.existing_items),
    6: MasterCheck(
        "ISSUE - Item Already Owned By Site", master.owned_matches, counting=True
    ),
    7: MasterCheck(
        "ISSUE - Alternate Id Already Registered", master.registered_alternate_ids
    ),
    8: MasterCheck(
        "ISSUE - Registered Under Another Alternate Id", master.differing_alternate_ids
    ),
    # Id suffixes
    9: Frequency("INFO - Rows Per Id Suffix", "tc_id", id_suffix, counting=True),
    10: ForbiddenPatternCheck(
        "INFO - Item Id With Two Suffixes",
        "tc_id",
        MULTIPLE_SUFFIXES_PATTERN,
        distinct=True,
    ),
    11: ForbiddenPatternCheck(
        "INFO - Item Id Without Proper Suffix",
        "tc_id",
        INVALID_SUFFIX_PATTERN,
        distinct=True,
    ),
    # Revisions
    12: MultipleValuesCheck(
        "ISSUE - Item With Several Revisions",
        ITEM_KEYS,
        "revision",
        count_as="rev_count",
        list_as="revision_list",
        list_repeats=True,
        counting=True,
    ),
    13: MultipleValuesCheck(
        "ISSUE - Revisions Created At The Same Moment",
        ("tc_id", "rev_creation_date"),
        "revision",
        count_as="cnt_revs_same_date",
        list_as="revisions_samedate",
        ordered=True,
    ),
    14: MissingValueCheck("ISSUE - Revision Missing", "revision", keys=ITEM_KEYS),
    15: Frequency("INFO - Rows Per Revision", "revision", ordered=True, counting=True),
    # Item ids
    16: MaxLengthCheck("ISSUE - Item Id Over 30 Characters", "tc_id", 30),
    17: MaxLengthCheck("ISSUE - Item Id Over 32 Characters", "tc_id", 32),
    18: ForbiddenPatternCheck("INFO - Item Id With White Space", "tc_id", ANY_SPACE),
    19: ForbiddenPatternCheck(
        "INFO - Item Id With White Space At An Edge", "tc_id", EDGE_SPACE
    ),
    20: ForbiddenPatternCheck(
        "INFO - Item Id With Forbidden Character", "tc_id", FORBIDDEN_IN_ID
    ),
    # Alternate ids
    21: Conflict(
        "INFO - Item With Several Alternate Ids", "tc_id", "alternateid", counting=True
    ),
    22: Conflict(
        "INFO - Alternate Id On Several Items",
        "alternateid",
        "tc_id",
        null_is_a_key=False,
        counting=True,
    ),
    23: MaxLengthCheck("ISSUE - Alternate Id Over 32 Characters", "alternateid", 32),
    24: ForbiddenPatternCheck(
        "INFO - Alternate Id With White Space", "alternateid", ANY_SPACE
    ),
    25: ForbiddenPatternCheck(
        "INFO - Alternate Id With White Space At An Edge", "alternateid", EDGE_SPACE
    ),
    26: ForbiddenPatternCheck(
        "INFO - Alternate Id With Forbidden Character", "alternateid", FORBIDDEN_IN_ID
    ),
    27: ForbiddenPatternCheck("ISSUE - Alternate Id With Colon", "alternateid", ":"),
    # Names
    28: MissingValueCheck("ISSUE - Name Missing", "name", keys=ITEM_KEYS),
    29: MaxLengthCheck("INFO - Name Over 30 Characters", "name", 30, keys=ITEM_KEYS),
    30: MaxLengthCheck("INFO - Name Over 32 Characters", "name", 32, keys=ITEM_KEYS),
    31: NonAsciiCheck("INFO - Name Outside ASCII", "name", keys=ITEM_KEYS),
    32: _null_count_check("INFO - Rows Without Second Name", "name2"),
    33: MaxLengthCheck(
        "INFO - Second Name Over 30 Characters", "name2", 30, keys=ITEM_KEYS
    ),
    34: NonAsciiCheck("INFO - Second Name Outside ASCII", "name2", keys=ITEM_KEYS),
    # Descriptions
    35: _null_count_check("INFO - Rows Without Description", "description"),
    36: MaxLengthCheck(
        "INFO - Description Over 240 Characters", "description", 240, keys=ITEM_KEYS
    ),
    37: ForbiddenPatternCheck(
        "INFO - Description With Pipe", "description", r"\|", keys=ITEM_KEYS
    ),
    38: ControlCharacterCheck(
        "ISSUE - Control Character In Text", "description", ("name",), keys=ITEM_KEYS
    ),
    # Dates
    39: _null_count_check("INFO - Rows Without Release Date", "rev_release_date"),
    40: _null_count_check("INFO - Rows Without Creation Date", "rev_creation_date"),
    41: Frequency(
        "INFO - Releases Per Decade", "rev_release_date", decade, ordered=True
    ),
    42: Frequency(
        "INFO - Creations Per Decade", "rev_creation_date", decade, ordered=True
    ),
    # Units, groups and statuses
    43: UnknownUnits("ISSUE - Unknown Unit Symbol", "symbol", counting=True),
    44: UnknownUnits("ISSUE - Unknown Unit Code", "code", counting=True),
    45: GroupFrequencyCheck("INFO - Rows Per Group", "owninggroup", counting=True),
    46: Frequency("INFO - Rows Per Item Status", "item_status", counting=True),
    47: Frequency("INFO - Rows Per Revision Status", "revision_status", counting=True),
    # Changes to existing items
    48: ExistingItemCheck("INFO - Revision Changes", master.revision_changes),
    49: ExistingItemCheck(
        "INFO - Ambiguous Revision Changes", master.ambiguous_revisions
    ),
    50: ExistingItemCheck("INFO - Status Changes", master.status_changes),
    51: ExistingItemCheck("INFO - Name Changes", master.name_changes),
    52: ExistingItemCheck("INFO - Description Changes", master.description_changes),
    53: ExistingItemCheck("INFO - Engineering Type Changes", master.type_changes),
    54: ExistingItemCheck("INFO - Unit Changes", master.unit_changes),
}

REPORT_PACKAGE = Package(NAME, "report", _VALIDATIONS)

UTILITY_INPUT_PACKAGE = Package.of(
    NAME,
    [
        MasterCheck("revision", master.revision_changes, ("inp",)),
        MasterCheck("status", master.status_changes, ("inp",)),
        MasterCheck("name", master.name_changes, ("inp",)),
        MasterCheck("description", master.description_changes, ("inp",)),
    ],
    "input_util",
)

BULK_INPUT_PACKAGE = Package.of(
    NAME, [MasterCheck("new items", master.new_items)], "input_bulk"
)

PACKAGES_BY_MODE = {
    package.mode: package
    for package in (REPORT_PACKAGE, UTILITY_INPUT_PACKAGE, BULK_INPUT_PACKAGE)
}
