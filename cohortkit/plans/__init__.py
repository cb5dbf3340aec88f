"""The Staphylococcus aureus bacteraemia cohort, its variants and its reports."""
