WITH @pooled_outputs
SELECT item AS output_id, dim::INT AS dim, pooled, n_tokens FROM pooled
