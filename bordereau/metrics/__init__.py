"""The fact table's thirteen business metrics and their breakdowns by dimension."""
