"""Session settings that force small test datasets through the large-input code paths."""

from wakeline import settings

LARGE_INPUT_SETTINGS = {
    settings.SMALL_INPUT_BYTES.name: 0,
    settings.MIN_ROWS_PER_SPLIT.name: 8,
    settings.VERSIONS_PER_BLOCK.name: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
