"""Where data comes from and goes to: raw tables, landed files, the lake."""

from emporia.sources.lake import Lake, workspace_root
from emporia.sources.raw import read_raw

__all__ = ["Lake", "read_raw", "workspace_root"]
