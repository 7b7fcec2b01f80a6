"""Writers for the valid zone and for rejected rows."""

from stagekit.sinks.csv import PUBLISH_READ_OPTIONS, PUBLISH_WRITE_OPTIONS, publication_exists, publish_csv, read_published, replaced_copies, write_rejects
from stagekit.sinks.publications import Publications

__all__ = [
    "PUBLISH_READ_OPTIONS", "PUBLISH_WRITE_OPTIONS", "Publications", "publication_exists", "publish_csv", "read_published", "replaced_copies", "write_rejects",
]
