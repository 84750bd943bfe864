"""Intermediate tables written to the cluster's shared folder."""

from cadenza.session import shared_folder, stored

__all__ = ["shared_folder", "stored"]
