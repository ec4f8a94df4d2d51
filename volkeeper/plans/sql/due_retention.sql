SELECT * FROM $retention_cycle WHERE action <> 'keep'
