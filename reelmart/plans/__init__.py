"""Business logic as DataFrame transformations: cleaning, modelling, reports and audits."""
