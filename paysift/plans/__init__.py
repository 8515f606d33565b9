"""Multi-step jobs: all-or-nothing loads, exports, report writers and incremental tables."""
