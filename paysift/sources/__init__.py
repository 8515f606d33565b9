"""Reading the star, writing its outputs, and the shared folder jobs write into."""

from paysift.sources.tables import Star, read_table
from paysift.sources.storage import shared_dir

__all__ = ["Star", "read_table", "shared_dir"]
