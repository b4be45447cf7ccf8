"""Job plans: reports, registers, invoices, workflow, identity, catalog and migration."""
