"""Column expressions: hosts, addresses, CIDR blocks, endpoints, node labels."""

from routelens.functions.addresses import (
    canonical_ip,
    cidr_family,
    format_ip,
    in_block,
    ip_family,
    mask_address,
    parse_ip,
    prefix_masks,
    with_address,
    with_canonical_ip,
    with_cidr,
)
from routelens.functions.hosts import (
    host_suffix,
    label_count,
    normalize_host,
    registrable_domain,
    strip_blanks,
    url_host,
)
from routelens.functions.labels import parse_node_label

__all__ = [
    "canonical_ip",
    "cidr_family",
    "format_ip",
    "host_suffix",
    "in_block",
    "ip_family",
    "label_count",
    "mask_address",
    "normalize_host",
    "parse_ip",
    "parse_node_label",
    "prefix_masks",
    "registrable_domain",
    "strip_blanks",
    "url_host",
    "with_address",
    "with_canonical_ip",
    "with_cidr",
]
