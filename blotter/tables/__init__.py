"""Jobs that build and maintain persisted tables. Each can be interrupted at any point and safely rerun."""
