"""Directory layout of the data lake."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths to each layer under a data lake root."""

    root: str

    @property
    def landed(self) -> str:
        """Landing zone for the daily JSON envelopes delivered by collectors."""
        return f"{self.root}/landed"

    @property
    def raw(self) -> str:
        """Records ingested from search results, stored as JSON Lines by source and day."""
        return f"{self.root}/raw"

    @property
    def silver(self) -> str:
        """Cleaned listings, by source and day."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Leaderboards, trends and summary metrics."""
        return f"{self.root}/gold"

    @property
    def serving(self) -> str:
        """Dimension and fact tables for dashboards."""
        return f"{self.root}/serving"

    @property
    def streams(self) -> str:
        """Streaming checkpoints and tables maintained only by streaming jobs."""
        return f"{self.root}/streams"

    @property
    def runs(self) -> str:
        """Progress metadata for multi-stage runs."""
        return f"{self.root}/runs"
