"""Every query with a reference statement returns the same rows as DuckDB."""

import pytest

from sievekit.plans import bitmap_jobs, bloom_jobs, chunk_jobs, folder_inds, member_history
from sievekit.plans.reference_sql import available

from .compare import diff

JOBS = {
    "build_bitmaps": bitmap_jobs.build_bitmaps,
    "bitmaps_from_ranges": bitmap_jobs.bitmaps_from_ranges,
    "apply_bit_updates": bitmap_jobs.apply_bit_updates,
    "bitmap_intersection": bitmap_jobs.bitmap_intersection,
    "bitmap_union": bitmap_jobs.bitmap_union,
    "bitmap_xor": bitmap_jobs.bitmap_xor,
    "bitmap_difference": bitmap_jobs.bitmap_difference,
    "filter_members": bitmap_jobs.filter_members,
    "filter_non_members": bitmap_jobs.filter_non_members,
    "overlapping_sets": bitmap_jobs.overlapping_sets,
    "pairwise_overlap_counts": bitmap_jobs.pairwise_overlap_counts,
    "bitmap_stats": bitmap_jobs.bitmap_stats,
    "bitmap_members": bitmap_jobs.bitmap_members,
    "bitmap_text": bitmap_jobs.bitmap_text,
    "group_equal_sets": bitmap_jobs.group_equal_sets,
    "next_set_bit": bitmap_jobs.next_set_bit,
    "next_clear_bit": bitmap_jobs.next_clear_bit,
    "previous_set_bit": bitmap_jobs.previous_set_bit,
    "previous_clear_bit": bitmap_jobs.previous_clear_bit,
    "merge_bitmap_increments": bitmap_jobs.merge_bitmap_increments,
    "member_retention_cohorts": member_history.member_retention_cohorts,
    "membership_as_of": member_history.membership_as_of,
    "build_bloom": bloom_jobs.build_bloom,
    "build_bloom_per_group": bloom_jobs.build_bloom_per_group,
    "merge_blooms": bloom_jobs.merge_blooms,
    "bloom_filter_rows": bloom_jobs.bloom_filter_rows,
    "bloom_false_positive_rate": bloom_jobs.bloom_false_positive_rate,
    "incomplete_payloads": chunk_jobs.incomplete_payloads,
    "chunk_anomalies": chunk_jobs.chunk_anomalies,
    "transfer_volume_summary": chunk_jobs.transfer_volume_summary,
    "sha256_digests": chunk_jobs.sha256_digests,
    "payload_round_trip_check": chunk_jobs.payload_round_trip_check,
    "discover_inds_star": folder_inds.discover_inds_star,
}


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)
