"""Defaults shared by the jobs.  Every job takes these as overridable arguments."""

# A score at or below this value marks the gene as essential for the model.
ESSENTIAL_THRESHOLD = -1.0

# Result size of the search and ranking reports.
TOP_K = 10

# Known essential genes used as positive controls by the quality check.
CONTROL_GENES = ("SNRPD3", "RPL15")

# The control line that every site screens.
CONTROL_MODEL = "MDL-0000007"

# Kinds of files in the listing.
GENE_EFFECT = "gene_effect"
MODEL_SHEET = "model_sheet"

# The ten columns of a model sheet, in sheet order.
MODEL_SHEET_COLUMNS = (
    "ModelID",
    "CellLineName",
    "StrippedCellLineName",
    "Age",
    "Sex",
    "OncotreeLineage",
    "OncotreePrimaryDisease",
    "OncotreeSubtype",
    "PrimaryOrMetastasis",
    "SourceNote",
)

# The three metadata columns carried onto effect rows.
LINEAGE_COLUMNS = ("OncotreeLineage", "OncotreePrimaryDisease", "OncotreeSubtype")

# Size bounds for broadcasting.  A side is broadcast only after its measured
# size is found to be under the bound; beyond it the join is a shuffle join
# (sort-merge, with adaptive skew splitting).
MAX_BROADCAST_HEADER_CELLS = 4_000_000
MAX_BROADCAST_ROWS = 2_000_000

# Text that one task takes when lines are dealt by model: about two million
# scores, which can be grouped or sorted in memory.
TASK_CHARS = 16_000_000
