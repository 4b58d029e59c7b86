"""Vendor ownership analysis: ownership chains, ultimate owners and spend by owner."""
