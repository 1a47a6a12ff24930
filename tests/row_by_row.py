"""Row-by-row reference implementation of the status merge, used to verify the distributed version."""

from collections.abc import Iterable

from fieldtally.schemas import STATUS_SCHEMA


def merge_rows(
    existing_rows: Iterable[dict],
    batch: Iterable[dict],
    wave: str,
    null_safe: bool = False,
) -> list[tuple]:
    """Upsert ``batch`` in the given order and return the full table. Batch rows must include ``updated_at``."""
    table = {(row["wave"], row["respondent_id"]): dict(row) for row in existing_rows}
    for row in batch:
        key = (wave, row["respondent_id"])
        new_code = 1 if row["end_part_code"] == 1 else None
        if key in table:
            old_status = table[key]["status"]
            old_code = 1 if table[key]["end_part_code"] == 1 else None
            unchanged = (old_status, old_code) == (row["status"], new_code)
            if unchanged and (null_safe or (old_status is not None and new_code == 1)):
                continue
        else:
            table[key] = {
                "wave": wave,
                "respondent_id": row["respondent_id"],
                "pp_resp_id": row["pp_resp_id"] or None,
                "sample_source": row["sample_source"],
            }
        table[key].update(
            status=row["status"],
            end_part_code=new_code,
            completion_ts=row["completion_ts"],
            completion_date=row["completion_ts"] and row["completion_ts"].date(),
            updated_at=row["updated_at"],
        )
    return [tuple(row[name] for name in STATUS_SCHEMA) for row in table.values()]
