0.215 * greatest(prediction, 0) + 0.201 * greatest(e, 0) + 0.22 * least(e, 0)
