"""Clinical analytics on Spark: compute care-quality measures from HL7 v2, C-CDA and CSV feeds."""

from carestrata.session import build_session
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import Sources
from carestrata.storage.warehouse import Warehouse

__all__ = ["Feeds", "Sources", "Warehouse", "build_session"]
