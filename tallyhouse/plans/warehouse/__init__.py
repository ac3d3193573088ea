"""Transform raw customers, transactions and alerts into staging views and materialised marts."""
