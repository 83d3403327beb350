"""DataFrame operators: rule parsing, classification, DNS, leases, groups, health, audits."""
