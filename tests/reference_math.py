"""Plain NumPy versions of the trainers, written independently, for comparison in tests."""

import hashlib

import numpy as np

from shardlearn.operators import cleaning

from .conftest import duck_for


def h(salt: str, key) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:15], 16)


def u(salt: str, key) -> float:
    return h(salt, key) / 2.0 ** 60


def clean_rows(directory: str, target: str):
    df = duck_for(directory).sql(cleaning.CLEAN_DENSE_EXAMPLES_SQL).df()
    df = df[df[target].notna()].sort_values("example_id").reset_index(drop=True)
    x = np.array(df["features"].tolist(), dtype=float)
    return df["example_id"].to_numpy(), x, df[target].to_numpy(dtype=float)


def standardize(x, fit_rows=None):
    base = x if fit_rows is None else x[fit_rows]
    mean = base.mean(axis=0)
    sd = base.std(axis=0, ddof=1)
    out = np.zeros_like(x)
    ok = sd > 0
    out[:, ok] = (x[:, ok] - mean[ok]) / sd[ok]
    return out


def with_intercept(x):
    return np.hstack([np.ones((len(x), 1)), x])


def loss_and_r(loss, m, y):
    if loss == "squared":
        return (m - y) ** 2 / 2, m - y
    if loss == "logistic":
        return np.maximum(m, 0) - y * m + np.log1p(np.exp(-np.abs(m))), 1 / (1 + np.exp(-m)) - y
    s = 2 * y - 1
    return np.maximum(0, 1 - s * m), np.where(s * m < 1, -s, 0.0)


def gd(xs, y, loss, rounds, lr, l2=0.0, rule="sgd", batch=None, ids=None):
    a = with_intercept(xs)
    theta = np.zeros(a.shape[1])
    state = np.zeros_like(theta)
    reg = np.ones_like(theta)
    reg[0] = 0
    objectives = []
    for t in range(rounds + 1):
        lv, _ = loss_and_r(loss, a @ theta, y)
        objectives.append(lv.mean() + l2 / 2 * np.sum(theta[1:] ** 2))
        if t == rounds:
            break
        rows = np.ones(len(y), bool) if batch is None else np.array([u(f"batch{t}", i) < batch for i in ids])
        if not rows.any():
            continue
        _, r = loss_and_r(loss, a[rows] @ theta, y[rows])
        g = a[rows].T @ r / rows.sum() + l2 * reg * theta
        if rule == "sgd":
            theta = theta - lr * g
        elif rule == "momentum":
            state = 0.9 * state + g
            theta = theta - lr * state
        else:
            state = state + g * g
            theta = theta - lr * g / (np.sqrt(state) + 1e-8)
    return theta, state, objectives


def ridge_exact(xs, y, l2):
    a = with_intercept(xs)
    pen = l2 * np.eye(a.shape[1])
    pen[0, 0] = 0
    return np.linalg.solve(a.T @ a / len(y) + pen, a.T @ y / len(y))


def logistic_newton(xs, y, l2, iters=50):
    a = with_intercept(xs)
    theta = np.zeros(a.shape[1])
    pen = l2 * np.eye(a.shape[1])
    pen[0, 0] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a @ theta)))
        g = a.T @ (p - y) / len(y) + pen @ theta
        hess = (a * (p * (1 - p))[:, None]).T @ a / len(y) + pen
        theta = theta - np.linalg.solve(hess + 1e-12 * np.eye(len(theta)), g)
    return theta


def softmax_gd(xs, cls, k, rounds, lr):
    a = with_intercept(xs)
    theta = np.zeros((k, a.shape[1]))
    onehot = np.eye(k)[cls.astype(int)]
    for _ in range(rounds):
        m = a @ theta.T
        m = m - m.max(axis=1, keepdims=True)
        p = np.exp(m) / np.exp(m).sum(axis=1, keepdims=True)
        theta = theta - lr * (p - onehot).T @ a / len(a)
    return theta


def kmeans(xs, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (h("init", int(ids[i])), ids[i]))[:k]
    c = xs[order].copy()
    sizes = None
    for _ in range(rounds):
        d = ((xs[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        sizes = np.bincount(assign, minlength=k)
        for j in range(k):
            if sizes[j]:
                c[j] = xs[assign == j].mean(axis=0)
    return c, sizes


def local_sgd(xs, y, ids, n_shards, steps, rounds, lr):
    a = with_intercept(xs)
    shard = np.array([h("shard", int(i)) % n_shards for i in ids])
    theta = np.zeros(a.shape[1])
    for _ in range(rounds):
        acc, total = np.zeros_like(theta), 0
        for k in range(n_shards):
            rows = shard == k
            if not rows.any():
                continue
            w = theta.copy()
            for _ in range(steps):
                _, r = loss_and_r("logistic", a[rows] @ w, y[rows])
                w = w - lr * a[rows].T @ r / rows.sum()
            acc += w * rows.sum()
            total += rows.sum()
        theta = acc / total
    return theta


def admm_ridge(xs, y, ids, n_shards, rounds, rho, l2):
    a = with_intercept(xs)
    n, d = a.shape
    shard = np.array([h("shard", int(i)) % n_shards for i in ids])
    z = np.zeros(d)
    duals = np.zeros((n_shards, d))
    for _ in range(rounds):
        ws = []
        for k in range(n_shards):
            ak, yk = a[shard == k], y[shard == k]
            ws.append(np.linalg.solve(ak.T @ ak / n + rho * np.eye(d), ak.T @ yk / n + rho * (z - duals[k])))
        ws = np.array(ws)
        avg = (ws + duals).mean(axis=0)
        z = n_shards * rho * avg / (l2 + n_shards * rho)
        z[0] = avg[0]
        duals = duals + ws - z
    return z


def block_coordinate(xs, y, n_blocks, rounds, l2):
    a = with_intercept(xs)
    n, d = a.shape
    ids = np.arange(-1, d - 1)
    theta = np.zeros(d)
    reg = np.where(ids == -1, 0.0, l2)
    objectives = []
    for t in range(rounds + 1):
        r = a @ theta - y
        objectives.append((r ** 2).sum() / (2 * n) + 0.5 * np.sum(reg * theta ** 2))
        if t == rounds:
            break
        g = a.T @ r / n + reg * theta
        new = theta.copy()
        for b in range(n_blocks):
            idx = np.where(np.mod(ids, n_blocks) == b)[0]
            ab = a[:, idx]
            new[idx] = theta[idx] - np.linalg.solve(ab.T @ ab / n + np.diag(reg[idx]), g[idx]) / n_blocks
        theta = new
    return theta, objectives


def sparse_logistic(directory, rounds, lr, rule="sgd"):
    con = duck_for(directory)
    coords = con.sql(cleaning.BUILD_SPARSE_COORDINATES_SQL).df()
    targets = con.sql(cleaning.BUILD_SPARSE_TARGETS_SQL).df().sort_values("example_id").reset_index(drop=True)
    feats = np.sort(coords["feature_id"].unique())
    fpos = {f: i for i, f in enumerate(feats)}
    epos = {e: i for i, e in enumerate(targets["example_id"])}
    rows = coords["example_id"].map(epos).to_numpy()
    cols = coords["feature_id"].map(fpos).to_numpy()
    vals = coords["value"].to_numpy()
    y = targets["label"].to_numpy()
    n = len(y)
    w = np.zeros(len(feats))
    sw = np.zeros(len(feats))
    b = sb = 0.0
    for _ in range(rounds):
        m = b + np.bincount(rows, weights=vals * w[cols], minlength=n)
        r = 1 / (1 + np.exp(-m)) - y
        g = np.bincount(cols, weights=r[rows] * vals, minlength=len(feats)) / n
        gb = r.mean()
        if rule == "sgd":
            w, b = w - lr * g, b - lr * gb
        else:
            sw += g * g
            nz = g != 0
            w[nz] = w[nz] - lr * g[nz] / (np.sqrt(sw[nz]) + 1e-8)
            if gb != 0:
                sb += gb * gb
                b -= lr * gb / (np.sqrt(sb) + 1e-8)
    return feats, w, sw, b, sb


def admm_logistic(xs, y, ids, n_shards, rounds, rho, l2):
    a = with_intercept(xs)
    n, d = a.shape
    shard = np.array([h("shard", int(i)) % n_shards for i in ids])
    z = np.zeros(d)
    duals = np.zeros((n_shards, d))
    ws = np.zeros((n_shards, d))
    for _ in range(rounds):
        for k in range(n_shards):
            ak, yk = a[shard == k], y[shard == k]
            v = ws[k]
            for _ in range(100):
                p = 1 / (1 + np.exp(-(ak @ v)))
                g = ak.T @ (p - yk) / n + rho * (v - z + duals[k])
                hess = (ak * (p * (1 - p))[:, None]).T @ ak / n + rho * np.eye(d)
                step = np.linalg.solve(hess, g)
                v = v - step
                if np.max(np.abs(step)) < 1e-12:
                    break
            ws[k] = v
        avg = (ws + duals).mean(axis=0)
        z = n_shards * rho * avg / (l2 + n_shards * rho)
        z[0] = avg[0]
        duals = duals + ws - z
    return z
