"""Plans composed from the operators: profiles, reports, span listings, batches."""
