"""Sources: message archives, waybill records and topics."""
